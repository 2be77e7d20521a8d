"""Deterministic random values derived only from a seed and a key.

Unlike ``rand()``, they are stable across task retries and changes in input order or partitioning.
"""

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import ColumnOrName


def uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Hash ``key_cols`` to a uniform double in [0, 1). Values are independent across seeds and salts."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols), 11)
        / 2.0**53
    )


def lowest_draws_filter(draw: Column, sample_size: int, row_count: Column) -> Column:
    """Build a predicate that keeps the ``sample_size`` smallest of ``row_count`` uniform draws without sorting.

    It oversamples slightly, so the probability of keeping too few rows is below 1e-20.
    """
    return draw * row_count < sample_size + 10 * math.sqrt(sample_size) + 100


def make_rng(seed: int, *key_parts: object) -> np.random.Generator:
    """Create a NumPy generator for the unit of work identified by ``key_parts``, such as one tree of one site."""
    digest = hashlib.sha256(repr((seed, *key_parts)).encode()).digest()
    return np.random.default_rng(int.from_bytes(digest, "big"))
