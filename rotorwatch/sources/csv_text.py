"""Parse CSV files stored as text in a ``content`` column, each with its own header.

Spark's CSV reader applies one schema to all files and cannot reject a single malformed file, so these are parsed with
regular expressions in the JVM. Lines end in LF or CRLF; a byte-order mark and blank lines are ignored. A field that
starts with a double quote may contain commas, line breaks and doubled quotes; any other quote is a literal character.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import ColumnOrName, as_column
from rotorwatch.parallel import shuffle_partition_count

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_LINE_PATTERN = (
    rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}(?:"|\z)|"|\r(?!\n))++'
)
_BALANCED_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,])"{_QUOTED_TEXT_PATTERN}"|(?<=[^,])")*+\z'
)
_FIELD_AND_COMMA_PATTERN = rf'((?:"{_QUOTED_TEXT_PATTERN}")?+[^,]*+),'
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_TEXT_PATTERN})"'

RECORDS_PER_CHUNK = 1000


def parse_fields(line: ColumnOrName) -> Column:
    """Parse a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, _QUOTED_PREFIX_PATTERN, "")
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(
        as_column(line).contains('"'), F.transform(raw_fields, unquote)
    ).otherwise(F.split(line, ","))


def count_fields(line: ColumnOrName) -> Column:
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    match_count = F.regexp_count(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN)
    )
    return F.when(as_column(line).contains('"'), match_count).otherwise(comma_count + 1)


def has_unclosed_quote(line: ColumnOrName) -> Column:
    return as_column(line).contains('"') & ~as_column(line).rlike(
        _BALANCED_QUOTES_PATTERN
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines ordinary expressions into the filters and lambdas that use them, but not generators.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its raw ``lines``, the parsed ``header`` and the remaining lines as ``records``.

    ``problem`` holds the reason a file is malformed, or null. It is only evaluated if used downstream.
    """
    text = F.expr(
        "if(startswith(content, '\\uFEFF'), substring(content, 2), coalesce(content, ''))"
    )
    lines = F.filter(
        F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 0),
        lambda line: line.rlike(r"\S"),
    )
    parsed_files = with_column_computed_once(files, "lines", lines).drop("content")
    parsed_files = with_column_computed_once(
        parsed_files, "header", parse_fields(F.get("lines", 0))
    )
    parse_error = (
        F.when(F.size("lines") == 0, "the file is empty")
        .when(has_unclosed_quote(F.element_at("lines", -1)), "a quote never closes")
        .when(
            F.exists("lines", lambda line: count_fields(line) > F.size("header")),
            "a record has too many fields",
        )
    )
    records = F.expr("slice(lines, 2, size(lines))")
    return parsed_files.withColumns({"records": records, "problem": parse_error})


def explode_records(
    files: DataFrame,
    key_columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record with the key and passthrough columns, a zero-based ``record_no`` and ``cells``.

    Records are first repartitioned in chunks, so a very large file is parsed by many tasks in parallel.
    """
    chunk_expr = f"""posexplode(transform(sequence(1, size(records), {RECORDS_PER_CHUNK}),
        first -> slice(records, first, {RECORDS_PER_CHUNK}))) AS (chunk_no, chunk)"""
    nonempty_files = with_column_computed_once(
        files, "records", F.col("records")
    ).filter("size(records) > 0")
    chunks = nonempty_files.selectExpr(
        *key_columns, *passthrough_columns, chunk_expr
    ).repartition(shuffle_partition_count(files.sparkSession), *key_columns, "chunk_no")
    lines = chunks.selectExpr(
        *key_columns,
        *passthrough_columns,
        "chunk_no",
        "posexplode(chunk) AS (line_no, line)",
    )
    record_no_expr = f"{RECORDS_PER_CHUNK}L * chunk_no + line_no AS record_no"
    return with_column_computed_once(lines, "cells", parse_fields("line")).selectExpr(
        *key_columns, *passthrough_columns, record_no_expr, "cells"
    )


def select_cells(
    files: DataFrame,
    key_columns: Sequence[str],
    field_names: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`explode_records` and align ``cells`` to ``field_names``, regardless of each file's column order.

    A cell is null if its name is missing from the header, and empty if the record has too few fields. For duplicate
    header names, the first occurrence is used.
    """
    positions = F.transform(
        F.lit(list(field_names)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    records = explode_records(
        with_column_computed_once(files, "positions", positions),
        key_columns,
        [*passthrough_columns, "positions"],
    )
    selected_cells = F.expr(
        "transform(positions, position -> if(position < 0, NULL, coalesce(get(cells, position), '')))"
    )
    return with_column_computed_once(records, "cells", selected_cells).drop("positions")
