"""Exact BM25 search over an inverted index that is divided by document.

Each task turns its documents into segments of bounded size, so no text is shuffled and a term that is in every document
is no hot key. The posting lists that a block of queries needs are brought together by segment and searched there, as
:mod:`rotorwatch.llm.intervals` describes. Weights come from the whole corpus, so all segments score alike.

A share of the segments is searched first. Each query's k-th hit among them is a floor for all the others, in which
most intervals are then never opened. Scores are integers, so the result is the same however the rows are divided.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.functions.numbers import quoted
from rotorwatch.functions.vectors import build_output_schema
from rotorwatch.llm.batches import run_bounds, text_slices, iter_utf8
from rotorwatch.llm.intervals import PostingLists
from rotorwatch.operators.ordered import top_n_per_group
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.parallel import task_count
from rotorwatch.workspace import materialize, measure_size

# A term is a run of ASCII letters, digits and anything beyond ASCII. Only A-Z are lowered.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TERM_BYTES = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_FIRST_SHARE = 1 / 16
_SEGMENTS = "segment long, term binary, documents long, places array<int>, counts array<int>, ids array<long>"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integers, with ``k1`` in tenths and ``b`` in percent.

    A term held by ``df`` of ``N`` documents weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``. It adds that weight times
    ``tf / (tf + k1 * m)`` in whole millionths, where ``m`` is ``1 - b + b * length / mean length`` in whole percent.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent."
            )

    def norms(self, lengths: list[int], documents: int, terms: int) -> np.ndarray:
        """``k1 * m`` in thousandths. The products are Python's, as those of a large corpus could pass 64 bits."""
        shares = [self.b_percent * length * documents // terms for length in lengths]
        return self.k1_tenths * (100 - self.b_percent + np.array(shares, np.int64))


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index as one table. Store ``segments`` to keep it; a table read back serves just as well.

    A row lists the ``places`` of the ``documents`` that hold a ``term`` within a ``segment``, and its ``counts`` there.
    Each segment also has one row without a term, with all its documents' ``ids`` and, as ``counts``, their lengths.
    """

    segments: DataFrame
    id_col: str = "doc_id"

    def search(
        self,
        queries: DataFrame,
        k: int,
        scoring: Bm25 = Bm25(),
        query_id_col: str = "query_id",
        text_col: str = "text",
        block_terms: int = 1 << 16,
    ) -> DataFrame:
        """``<query_id_col>, rank, <id_col>, score`` for each query's ``k`` best documents that score above 0.

        Ranks start at 1 and ties go to the smaller id. Each term of a query counts once, however long the text. Rows
        that share an id, repeats included, are one query with all their terms. A null id or a null or empty text finds
        nothing. Other columns are ignored, and an empty side gives no rows. A block has about ``block_terms`` terms.
        """
        if min(k, block_terms) < 1:
            raise ValueError("k and block_terms must be positive.")
        length = F.aggregate(
            "counts", F.lit(0).cast("long"), lambda total, count: total + count
        )
        documents, all_terms = (
            self.segments.filter("term IS NULL")
            .agg(F.sum("documents"), F.sum(length))
            .first()
        )
        asked = self._weighted_terms(
            queries.select(quoted(query_id_col), quoted(text_col)), documents or 0
        )
        blocks = measure_size(asked).rows // block_terms + 1

        def search_segment(rows: pa.Table) -> pa.Table:
            header = rows.filter(rows["term"].is_null())
            norms = scoring.norms(header["counts"][0].as_py(), documents, all_terms)
            return _top_k_in_segment(
                rows.filter(rows["term"].is_valid()),
                header["ids"][0].values.to_numpy(),
                norms,
                k,
            )

        def best(hits: DataFrame) -> DataFrame:
            return top_n_per_group(hits, ["query"], [F.desc("score"), "id"], k)

        def hits_in(chosen: Column, floored: DataFrame) -> DataFrame:
            tiles = _build_tiles(self.segments.filter(chosen), floored, blocks).groupBy(
                "segment", "block"
            )
            return tiles.applyInArrow(
                search_segment,
                build_output_schema(asked, ["query"], "id long, score long"),
            )

        goes_first = uniform(0, "first segments", "segment") < _FIRST_SHARE
        early = materialize(
            best(hits_in(goes_first, asked.withColumn("floor", F.lit(1))))
        )
        floors = early.filter(F.col("rank_no") == k).selectExpr(
            "query", "score AS floor"
        )
        late = hits_in(
            ~goes_first, skew_aware_join(asked, floors, ["query"]).fillna({"floor": 1})
        )
        ranked = best(early.drop("rank_no").unionByName(late))
        return ranked.select("query", "rank_no", "id", "score").toDF(
            query_id_col, "rank", self.id_col, "score"
        )

    def _weighted_terms(self, queries: DataFrame, documents: int) -> DataFrame:
        """``query, term, weight`` for each distinct term of a query that can add to a score."""
        named = queries.toDF("query", "text").filter("query IS NOT NULL")
        asked = named.select(
            "query", F.explode(terms(F.col("text")).cast("array<binary>")).alias("term")
        ).distinct()
        vocabulary = materialize(asked.select("term").distinct())
        held = skew_aware_join(
            self.segments.select("term", "documents"), vocabulary, ["term"], "inner"
        )
        weight = F.floor(
            1000 * F.ln(F.lit(2.0 * documents + 2) / (2 * F.sum("documents") + 1))
        )
        weights = materialize(
            held.groupBy("term").agg(weight.alias("weight")).filter("weight > 0")
        )
        return materialize(skew_aware_join(asked, weights, ["term"], "inner"))


def terms(text: Column) -> Column:
    """The terms of a text in order, repeats included."""
    return F.regexp_extract_all(
        F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(TERM), 0
    )


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_bytes: int = 12 << 20,
) -> LexicalIndex:
    """Index every term of every whole text, in one scan. A segment is closed once it has ``segment_bytes`` of text.

    Ids are integers. Rows with a null id or without a term, such as null and empty texts, are neither found nor
    counted. Rows that share an id, repeats included, are separate documents. Other columns are ignored.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, rows in enumerate(
            _batch_into_segments(batches, segment_bytes), first_segment
        ):
            yield _invert_segment(rows.sort_by("id"), segment)

    named = docs.select(F.col(quoted(id_col)).cast("long"), quoted(text_col)).toDF(
        "id", "text"
    )
    worded = named.filter(F.col("id").isNotNull() & F.col("text").rlike(TERM))
    return LexicalIndex(materialize(worded.mapInArrow(index, _SEGMENTS)), id_col)


def _batch_into_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for rows in text_slices(batch["text"]):
            held.append(batch[rows])
            size += held[-1].nbytes
            if size >= segment_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _invert_segment(docs: pa.Table, segment: int) -> pa.RecordBatch:
    """A segment's rows, for documents in order of id that each have a term."""
    spaced = pa.array(
        [text.translate(_TERM_BYTES).strip() for text in iter_utf8(docs["text"])],
        pa.binary(),
    )
    split = pc.ascii_split_whitespace(spaced.view(pa.string()))
    coded = split.flatten().view(pa.binary()).dictionary_encode()
    lengths = split.value_lengths().to_numpy()
    everyone = np.arange(len(docs))
    occurrences = coded.indices.to_numpy().astype(np.int64) * len(docs) + np.repeat(
        everyone, lengths
    )
    postings, counts = np.unique(occurrences, return_counts=True)
    bounds = np.append(
        run_bounds(postings // len(docs)), len(postings) + len(docs)
    ).astype(np.int32)
    ids = pa.array([docs["id"].to_numpy()], pa.list_(pa.int64()))
    return pa.record_batch(
        {
            "segment": np.full(len(bounds) - 1, segment),
            "term": pa.concat_arrays([coded.dictionary, pa.nulls(1, pa.binary())]),
            "documents": np.diff(bounds).astype(np.int64),
            "places": pa.ListArray.from_arrays(
                bounds, np.append(postings % len(docs), everyone).astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(
                bounds, np.append(counts, lengths).astype(np.int32)
            ),
            "ids": pa.concat_arrays([pa.nulls(len(coded.dictionary), ids.type), ids]),
        }
    )


def _build_tiles(segments: DataFrame, asked: DataFrame, blocks: int) -> DataFrame:
    """For each segment and block of queries: the row of ids, and each list that is asked for with its ``askers``."""
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
    askers = F.collect_list(F.struct("query", "floor")).alias("askers")
    wanted = materialize(asked.groupBy(block, "term", "weight").agg(askers))
    headers = segments.filter("term IS NULL").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    rows = skew_aware_join(segments, wanted, ["term"], "inner").unionByName(
        headers, allowMissingColumns=True
    )
    return rows.repartition(task_count(segments.sparkSession), "segment", "block")


def _top_k_in_segment(
    lists: pa.Table, ids: np.ndarray, norms: np.ndarray, k: int
) -> pa.Table:
    if not lists.num_rows:
        return pa.table({})
    sizes = lists["documents"].to_numpy()
    places, counts = (
        pc.list_flatten(lists[name]).to_numpy().astype(np.int64)
        for name in ("places", "counts")
    )
    impacts = np.repeat(lists["weight"].to_numpy(), sizes) * (
        10**9 * counts // (1000 * counts + norms[places])
    )
    postings = PostingLists(sizes, places, impacts, len(ids))

    askers = lists["askers"].combine_chunks()
    pairs = pa.Table.from_struct_array(askers.flatten()).append_column(
        "term", askers.value_parent_indices()
    )
    queries = pairs.group_by(["query", "floor"], use_threads=False).aggregate(
        [("term", "list")]
    )
    found = [
        postings.best_documents(own.values.to_numpy(), k, floor)
        for own, floor in zip(queries["term_list"], queries["floor"].to_pylist())
    ]
    best, scores = map(np.concatenate, zip(*found))
    query = np.repeat(np.arange(len(found)), [len(own) for own, _ in found])
    return pa.table(
        {"query": queries["query"].take(query), "id": ids[best], "score": scores}
    )
