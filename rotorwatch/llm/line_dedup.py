"""Deduplicate repeated blocks of lines, such as licence headers and navigation blocks.

A rolling hash is computed over a document's line hashes, and a chunk ends at each strict local minimum (Bjorner,
Blass and Gurevich, "Content-Dependent Chunking for Differential Compression", 2010). A boundary depends only on the
few lines around it, so a passage is chunked the same way wherever it appears.

Where one line or a short cycle of lines repeats, the hashes tie and there is no strict minimum. Such a run is split at
its ends and at fixed intervals from its start, so that its chunks match each other and those of the same run elsewhere.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.rows import field, let, prefix_with_row_key, restore_columns
from rotorwatch.llm.words import WORD_PATTERN


def remove_repeated_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    window: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate chunks from each row's text and add ``n_lines``, ``n_removed`` and ``removed``.

    Chunks have at least ``min_lines`` lines, about ``2 * min_lines - 1`` on average, and the hash rolls over ``window``
    lines. Among byte-identical chunks, the first by id and then position is kept. ``removed`` lists the line ranges
    ``[start, end)`` of the others. LF is the only line separator.

    A run of more than ``min_lines`` identical lines is split every ``min_lines`` lines, with the remainder in its last
    chunk. Adjacent lines that are too few to form a chunk are merged into the run's nearest chunk.

    Texts of fewer than ``min_lines`` lines and whitespace-only chunks are unchanged. Null texts stay null and, like
    empty texts, have zero lines. Long texts are not truncated. Null ids sort last, and different texts with the same id
    are ordered by hash. Rows with the same id and text count as one document and get the same result. Empty input gives
    empty output. Existing columns with the same names as the added columns are overwritten.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError(
            "A chunk needs at least 2 lines, and the hash rolls over 1 to 64 of them."
        )
    text = field(text_col)
    keyed_df = prefix_with_row_key(docs, id_col, text)
    chunks_expr = line_chunks(text, min_lines, window)
    first_occurrences_df = _first_occurrences(
        keyed_df.select("key", F.inline(chunks_expr)).filter("removable")
    )

    chunks = F.col("chunks")
    removable = F.filter(chunks, lambda chunk: chunk.removable).getField("number")
    flagged_df = (
        keyed_df.join(first_occurrences_df.hint("merge"), "key", "left")
        .withColumn("chunks", chunks_expr)
        .withColumn(
            "repeats",
            F.array_except(
                removable, F.coalesce("firsts", F.array().cast("array<int>"))
            ),
        )
    )
    retained = F.transform(
        F.array_except(chunks.getField("number"), "repeats"),
        lambda index: chunks[index].content,
    )
    removed = F.transform("repeats", lambda index: chunks[index].lines)
    return restore_columns(
        flagged_df,
        **{text_col: F.when(text.isNotNull(), F.array_join(retained, "\n"))},
        n_lines=F.when(text != "", F.element_at(chunks, -1).lines.end)
        .otherwise(0)
        .cast("long"),
        n_removed=F.aggregate(
            removed,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        removed=removed,
    )


def line_chunks(text: Column, min_lines: int, window: int) -> Column:
    """Split a text into ordered chunks: structs of ``number``, ``lines`` (a range), ``content`` and ``removable``."""

    def build_chunk(lines: Column, ends: Column, chunk_index: Column) -> Column:
        start = F.coalesce(F.get(ends, chunk_index - 1), F.lit(0))
        end = ends[chunk_index]
        # Avoid slice(): inside a lambda it copies the whole array for every chunk.
        joined = F.array_join(
            F.transform(F.sequence(start, end - 1), lambda index: lines[index]), "\n"
        )
        return let(
            joined,
            lambda content: F.struct(
                chunk_index.alias("number"),
                F.struct(start.alias("start"), end.alias("end")).alias("lines"),
                content.alias("content"),
                ((end - start >= min_lines) & content.rlike(WORD_PATTERN)).alias(
                    "removable"
                ),
            ),
        )

    def split_into_chunks(lines: Column) -> Column:
        rolling = let(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda hashes: _rolling_hash(hashes, window),
        )
        chunk_ends = let(rolling, lambda hashes: _chunk_ends(lines, hashes, min_lines))
        return let(
            chunk_ends,
            lambda ends: F.transform(
                ends, lambda _, index: build_chunk(lines, ends, index)
            ),
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), split_into_chunks)


def _rolling_hash(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash of the ``window`` line hashes ending at each line."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        value = F.coalesce(F.get(hashes, index - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    def hash_window(line_hash: Column, index: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(index, lag)),
            range(1, window),
            line_hash,
        )

    return F.transform(hashes, hash_window)


def _chunk_ends(lines: Column, hashes: Column, min_lines: int) -> Column:
    """Return exclusive chunk end offsets, at least ``min_lines`` apart. Run cut points override nearby local minima."""
    num_lines = F.size(lines)
    minima = _local_minima(hashes, min_lines)

    def enforce_min_spacing(cuts: Column) -> Column:
        return F.filter(
            cuts,
            lambda cut, index: (index == 0)
            | (cut - F.get(cuts, index - 1) >= min_lines),
        )

    def merge_cuts(run_cuts: Column) -> Column:
        excluded = F.flatten(
            F.transform(
                run_cuts,
                lambda cut: F.sequence(cut - min_lines + 1, cut + min_lines - 1),
            )
        )
        interior_cuts = F.filter(
            run_cuts, lambda cut: cut.between(min_lines, num_lines - min_lines)
        )
        cuts = F.sort_array(
            F.array_union(F.array_except(minima, excluded), interior_cuts)
        )
        return F.when(F.size(run_cuts) == 0, minima).otherwise(
            let(cuts, enforce_min_spacing)
        )

    return F.concat(let(_run_cuts(lines, min_lines), merge_cuts), F.array(num_lines))


def _local_minima(hashes: Column, min_lines: int) -> Column:
    """Return the end offsets where the rolling hash is a strict local minimum, always at least ``min_lines`` apart."""
    num_lines = F.size(hashes)

    def is_minimum(end: Column) -> Column:
        checks = [
            hashes[end - 1] < F.get(hashes, end - 1 + step)
            for step in range(1 - min_lines, min_lines)
            if step
        ]
        return reduce(
            operator.and_, checks, end.between(min_lines, num_lines - min_lines)
        )

    return F.filter(F.sequence(F.lit(1), num_lines), is_minimum)


def _run_cuts(lines: Column, min_lines: int) -> Column:
    """Return the cut points of all runs of repeated lines.

    A run has ``min_lines`` or more consecutive lines that each duplicate a line fewer than ``min_lines`` lines earlier.
    It starts at the line that its first duplicate matches.
    """

    def find_previous_match(index: Column) -> Column:
        candidates = [index - lag for lag in range(1, min_lines)]
        return F.coalesce(
            *(
                F.when(F.get(lines, other) == F.get(lines, index), other)
                for other in candidates
            )
        )

    def collect_cuts(unmatched_indices: Column) -> Column:
        def split_run(line_index: Column, position: Column) -> Column:
            end = F.get(unmatched_indices, position + 1)
            starts = F.sequence(
                find_previous_match(line_index + 1), end - min_lines, F.lit(min_lines)
            )
            return F.when(
                end - line_index > min_lines, F.concat(starts, F.array(end))
            ).otherwise(F.array())

        return F.flatten(F.transform(unmatched_indices, split_run))

    return let(
        F.filter(
            F.sequence(F.lit(0), F.size(lines)),
            lambda i: find_previous_match(i).isNull(),
        ),
        collect_cuts,
    )


def _first_occurrences(chunks: DataFrame) -> DataFrame:
    """Return, for each document, the indices of its chunks that are first occurrences in the corpus.

    The hash makes sorting cheap, while the raw bytes determine equality. Only each group's first occurrence is emitted,
    so duplicates of a common chunk are partially aggregated before the shuffle and do not cause skew.
    """
    groups = chunks.groupBy(F.xxhash64("content"), F.col("content").cast("binary"))
    first_occurrences_df = groups.agg(
        F.min(F.struct("key", "number")).alias("first")
    ).select("first.*")
    return first_occurrences_df.groupBy("key").agg(
        F.collect_list("number").alias("firsts")
    )
