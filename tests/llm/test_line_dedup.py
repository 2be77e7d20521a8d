import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rotorwatch.llm.line_dedup import remove_repeated_chunks
from rotorwatch.llm.queries import texts_without_repeated_chunks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_run_boundaries(lines: list[str], min_lines: int) -> set[int]:
    boundaries, start = set(), 0
    for end in range(1, len(lines) + 1):
        if (
            end == len(lines)
            or lines[end] not in lines[max(0, end - min_lines + 1) : end]
        ):
            if end - start > min_lines:
                run_start = max(
                    index
                    for index in range(start + 1)
                    if lines[index] == lines[start + 1]
                )
                boundaries |= {*range(run_start, end - min_lines + 1, min_lines), end}
            start = end
    return boundaries


def reference_chunks(text: str, min_lines: int, window: int) -> list[list[str]]:
    lines = text.split("\n")
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for index in range(len(lines)):
        value = 0
        for lag in range(min(window, index + 1)):
            value ^= hashes[index - lag] << lag | hashes[index - lag] >> 64 - lag
        rolling_hashes.append(to_signed_int64(value))
    boundaries = [
        end
        for end in range(min_lines, len(lines) - min_lines + 1)
        if sum(
            other <= rolling_hashes[end - 1]
            for other in rolling_hashes[end - min_lines : end + min_lines - 1]
        )
        == 1
    ]
    run_boundaries = reference_run_boundaries(lines, min_lines)
    boundaries = [
        pos
        for pos in boundaries
        if all(abs(pos - other) >= min_lines for other in run_boundaries)
    ]
    boundaries = sorted(
        boundaries
        + [pos for pos in run_boundaries if min_lines <= pos <= len(lines) - min_lines]
    )
    boundaries = [
        pos
        for previous, pos in zip([0, *boundaries], boundaries)
        if pos - previous >= min_lines
    ]
    return [
        lines[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def reference_dedup(
    rows: list[tuple], min_lines: int = 2, window: int = 2
) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines = []
        n_lines = text.count("\n") + 1 if text else 0
        for chunk in reference_chunks(text, min_lines, window) if text else []:
            if (
                tuple(chunk) not in seen
                or len(chunk) < min_lines
                or not split_words("".join(chunk))
            ):
                retained_lines += chunk
            seen.add(tuple(chunk))
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            n_lines - len(retained_lines),
        )
    return [results[row[:2]] for row in rows]


def make_lines(count: int, seed: object) -> list[str]:
    return [prose(4, (seed, line)) for line in range(count)]


def test_corpus_matches_reference(spark, corpus_dir):
    deduped_rows = texts_without_repeated_chunks(spark, str(corpus_dir)).collect()
    assert sorted_rows(deduped_rows) == sorted_rows(
        reference_dedup(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    )
    assert any(row.n_removed for row in deduped_rows)


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (4, 3)])
def test_edge_case_rows_match_reference(spark, as_if_large, min_lines, window):
    rows = [
        *make_edge_case_rows(),
        (20, "\n\n\n"),
        (21, "\n\n\n"),
        (22, "Alone"),
        (23, "a\nb"),
        (24, "a\r\nb"),
        (None, "a\nb"),
    ]
    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, rows), min_lines, window
    )
    expected = reference_dedup(rows, min_lines, window)
    assert sorted_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == sorted_rows(expected)


def test_removes_shared_block_at_any_offset_and_keeps_unique_lines(spark):
    shared_block = make_lines(40, "licence")
    unique_lines = {
        doc_id: (make_lines(doc_id % 7, doc_id), make_lines(3, -doc_id))
        for doc_id in range(1, 60)
    }
    rows = [
        (doc_id, "\n".join([*before, *shared_block, *after]))
        for doc_id, (before, after) in unique_lines.items()
    ]
    deduped_by_id = {
        row.doc_id: row
        for row in remove_repeated_chunks(
            make_documents_df(spark, [*rows, (99, rows[0][1])])
        ).collect()
    }
    assert deduped_by_id[1].text == rows[0][1] and deduped_by_id[99].text == ""
    for doc_id, text in rows[1:]:
        row, (before, after) = deduped_by_id[doc_id], unique_lines[doc_id]
        removed_indices = {index for span in row.removed for index in range(*span)}
        assert row.text.split("\n") == [
            line
            for index, line in enumerate(text.split("\n"))
            if index not in removed_indices
        ]
        assert row.n_removed >= 28 and {*before, *after} <= set(row.text.split("\n"))


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (4, 3)])
def test_deduplicates_repeated_line_runs_within_and_across_documents(
    spark, min_lines, window
):
    def make_text(doc_id: int, run: list[str]) -> str:
        return "\n".join(
            [*make_lines(4 + doc_id % 3, doc_id), *run, *make_lines(4, -doc_id)]
        )

    rows = [
        (1, make_text(1, ["Read more."] * 92)),
        *((n, make_text(n, ["Share this."] * 41)) for n in range(2, 20)),
    ]
    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, rows), min_lines, window
    )
    first_occurrences = [
        (1, make_text(1, ["Read more."] * min_lines)),
        (2, make_text(2, ["Share this."] * (2 * min_lines + 1))),
    ]
    assert sorted_rows(deduped_df.select("doc_id", "text")) == sorted_rows(
        first_occurrences + [(n, make_text(n, [])) for n in range(3, 20)]
    )


def test_deduplicates_repeating_pattern_shorter_than_min_lines(spark):
    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, [(1, "\n".join(["tick", "tock"] * 50))]), min_lines=4
    )
    assert deduped_df.first().text == "tick\ntock\ntick\ntock"


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (4, 3)])
def test_adjacent_runs_match_reference_and_exact_duplicates_are_emptied(
    spark, min_lines, window
):
    rng = random.Random(1)
    texts = [
        "\n".join("".join(rng.choice("abcde") * rng.randint(1, 7) for _ in range(6)))
        for _ in range(200)
    ]
    rows = list(enumerate(texts * 2))
    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, rows), min_lines, window
    )
    results = sorted_rows(deduped_df.select("doc_id", "text", "n_lines", "n_removed"))
    assert results == sorted_rows(reference_dedup(rows, min_lines, window))
    assert not any(text for doc_id, text, *_ in results if doc_id >= len(texts))


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.length(F.lit("")).cast("long"))
    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, [(1, "a\nb"), (2, "a\nc"), (3, "a\nb")])
    )
    assert sorted_rows(deduped_df.select("doc_id", "text")) == [
        (1, "a\nb"),
        (2, "a\nc"),
        (3, ""),
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a\nb")])
    assert_conflicting_columns_preserved(
        remove_repeated_chunks(
            with_conflicting_columns(docs, "removed", "N_LINES", "firsts")
        )
    )
    assert remove_repeated_chunks(docs.limit(0)).collect() == []
