"""Word tokenization shared by all corpus operators: a word is a run of characters other than ASCII whitespace.

``bytes.split()`` and Arrow's ``ascii_split_whitespace`` split on the same characters, so executor code uses those.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")
