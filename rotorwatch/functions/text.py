"""Parsing and type inference for CSV cells and raw labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import ColumnOrName, as_column, flag

# Strings treated as missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Stricter than Spark's cast, which also accepts "NaN", "1d", "1f" and hexadecimal floats.
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
# Comma-separated values containing only characters for which Spark's cast and NUMBER_PATTERN agree.
_PLAIN_NUMBERS_PATTERN = r"\A[-.\d]++(?:,[-.\d]++)*+\z"


def is_missing(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit("")).isin(*NULL_MARKERS)


def text_or_null(text: ColumnOrName) -> Column:
    """Replace null markers with null, leaving other strings unchanged."""
    return F.when(~is_missing(text), as_column(text))


def is_number(text: ColumnOrName) -> Column:
    return as_column(text).rlike(NUMBER_PATTERN)


def to_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if it is invalid. Never returns NaN or raises an error."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def to_numbers(texts: Column) -> Column:
    """Apply :func:`to_number` to each array element, using a single regex match when all are plain decimals."""
    can_cast_directly = F.array_join(texts, ",").rlike(_PLAIN_NUMBERS_PATTERN)
    return F.when(can_cast_directly, texts.try_cast("array<double>")).otherwise(
        F.transform(texts, to_number)
    )


def needs_maintenance(label: ColumnOrName) -> Column:
    """Return 1 if the label parses as a positive number, and 0 otherwise, including for invalid and null labels."""
    return flag(to_number(label) > 0)


_BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4


def compatible_types(text: ColumnOrName) -> Column:
    """Return a bitmask of the data types that can represent this value. Aggregate over a column with ``bit_and``."""
    text = as_column(text)
    return (
        F.when(
            text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
            _BIGINT | _DOUBLE,
        )
        .when(is_number(text) | is_missing(text), _DOUBLE)
        .when(text.rlike(BOOLEAN_PATTERN), _BOOLEAN)
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a :func:`compatible_types` bitmask, or ``string`` if the mask is 0 or null."""
    return (
        F.when(type_mask.bitwiseAND(_BIGINT) != 0, "bigint")
        .when(type_mask.bitwiseAND(_DOUBLE) != 0, "double")
        .when(type_mask.bitwiseAND(_BOOLEAN) != 0, "boolean")
        .otherwise("string")
    )
