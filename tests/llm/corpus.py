"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' temporary columns or need special quoting.
CONFLICTING_COLUMNS = (
    *"row key id count salt bucket size copies match chunks hashes cut tokens origin place chances".split(),
    *("_chunk", "_serial", "_range", "a.b", "odd `name`"),
)


def prose(words: int, seed: object) -> str:
    """Generate random lowercase words that are unlikely to overlap with those from another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("bcdfghklmnprstaeiou", k=rng.randint(5, 9)))
        for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, "en", *(rest or ["web"]), len(text) if text else None)
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers null and blank texts; null, duplicate and extreme IDs; duplicate rows; unusual whitespace; and one very
    long text.
    """
    passage = prose(30, "passage")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\v\f", "a"),
        (4, "Alone", "b"),
        (5, f"{passage}\n{prose(9, 5)}", "b"),
        (5, f"{passage}\n{prose(9, 5)}", "b"),
        (5, prose(25, "same id"), "b"),
        (None, f"{prose(4, 'null id')} {passage}", "a"),
        (None, None, None),
        (
            6,
            f"ÄÖ İ no\xa0break\u2003 \x1c \x85 \x00 😀\r\n{passage.replace(' ', '  ')}\n",
            "é",
        ),
        (-(2**63), prose(15, "lowest"), "Z"),
        (2**63 - 1, prose(15, "lowest"), "😀"),
        (7, "\n".join(prose(3, line % 40_000) for line in range(50_000)), "\ufffd"),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    literal_cols = [
        F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)
    ]
    return df.select(
        "*", *literal_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    row = df.first()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == name for name in CONFLICTING_COLUMNS) and row["tags"] == {
        "k": 1
    }


def read_stored_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        data_dir / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
