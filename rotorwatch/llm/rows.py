"""Column prefixing, row key and join helpers for the corpus operators.

Operators prefix every input column to avoid name collisions with intermediate columns. The original names are
restored on output, and a result column replaces an input column of the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import ColumnOrName, quoted
from rotorwatch.parallel import shuffle_partition_count

_PREFIX = "input_"


def prefix_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(_PREFIX + name for name in df.columns))


def field(name: str) -> Column:
    """Reference an input column of a prefixed DataFrame by its original name."""
    return F.col(quoted(_PREFIX + name))


def restore_columns(
    packed: DataFrame, /, *extra_cols: str, **computed: ColumnOrName
) -> DataFrame:
    """Select the input columns under their original names, followed by ``extra_cols`` and the ``computed`` columns."""
    replaced = {name.lower() for name in (*extra_cols, *computed)}
    inputs = [
        name.removeprefix(_PREFIX)
        for name in packed.columns
        if name.startswith(_PREFIX)
    ]
    inputs = [name for name in inputs if name.lower() not in replaced]
    return packed.select(*map(field, inputs), *extra_cols, *computed.values()).toDF(
        *inputs, *extra_cols, *computed
    )


def prefix_with_row_key(df: DataFrame, id_col: str, content: Column) -> DataFrame:
    """Prefix the columns and add a non-null ``key`` that sorts by id, nulls last.

    The key includes a hash of ``content`` to distinguish rows with duplicate or null ids.
    """
    prefixed = prefix_columns(df)
    row_id = field(id_col)
    key = F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(content).alias("content"),
    )
    # Match the key's nullable type after materialization. Otherwise a join would cast it and reshuffle the text.
    return prefixed.withColumn(
        "key", key.cast(prefixed.select(key).schema[0].dataType.toNullable())
    )


def hashable_row(df: DataFrame) -> Column:
    """Build a hashable struct of the prefixed columns of ``df``.

    Maps are cast to strings, and null indicators are added because hash functions skip nulls.
    """
    values = [
        field(name).cast("string") if "map<" in dtype else field(name)
        for name, dtype in df.dtypes
    ]
    return F.struct(*values, *(value.isNull() for value in values))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def salted_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``df``, which may be heavily skewed on ``key``, with ``lookup``, which has one row per key.

    Neither side is broadcast. ``df`` is salted, and each ``lookup`` row is replicated only for the salt values that
    occur with its key. ``df`` is scanned twice.
    """
    row_hash = F.xxhash64(*map(quoted, df.columns))
    salted = df.withColumn(
        "salt", F.pmod(row_hash, F.lit(shuffle_partition_count(df.sparkSession)))
    )
    salted_lookup = (
        salted.select(key, "salt").distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(salted_lookup.hint("merge"), [key, "salt"], "left").drop("salt")
