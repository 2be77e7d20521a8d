"""Feature extraction for the quality classifier's two views of a document: its text and its source metadata."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import finite_or_null
from rotorwatch.llm.batches import run_bounds, text_slices
from rotorwatch.llm.logistic import VIEW_SCHEMA

NUM_TEXT_STATISTICS = 14
METADATA_SLOTS = 512
# Each word's prefix is also used as a language-independent stem, so that inflected forms share a feature.
STEM_LENGTH = 4

_PUNCTUATION = ".,;:!?'\"()[]«»„“”‘’¿¡…"


def text_view(text: Column, vocabulary: Sequence[str]) -> Column:
    """Extract whole-text style statistics and a flag for each ``vocabulary`` term present. Null is treated as empty."""

    @F.arrow_udf(VIEW_SCHEMA)
    def extract_features(texts: pa.Array) -> pa.Array:
        vocabulary_array = pa.array(vocabulary, pa.string())
        return pa.concat_arrays(
            [
                _Words.of(texts[rows]).view(vocabulary_array)
                for rows in text_slices(texts)
            ]
        )

    return extract_features(text)


def distinct_terms(text: Column) -> Column:
    """Return a text's distinct words and stems, lowercased and stripped of surrounding punctuation."""

    @F.arrow_udf("array<string>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_Words.of(texts[rows]).terms() for rows in text_slices(texts)]
        )

    return extract_terms(text)


def metadata_view(
    categorical_cols: Sequence[Column], numeric_cols: Sequence[Column]
) -> Column:
    """Log-scale the numeric columns and feature-hash the categorical columns.

    Null and non-finite numbers are imputed as 0. A null category is hashed like any other value.
    """
    imputed = [
        F.coalesce(finite_or_null(col.cast("double")), F.lit(0.0))
        for col in numeric_cols
    ]
    values = [F.signum(col) * F.log1p(F.abs(col)) for col in imputed]
    hashes = [
        F.xxhash64(F.lit(position), col.cast("string"))
        for position, col in enumerate(categorical_cols)
    ]
    flags = [F.pmod(hashed, F.lit(METADATA_SLOTS)) for hashed in hashes]
    return F.struct(F.array(*values), F.array_distinct(F.array(*flags))).cast(
        VIEW_SCHEMA
    )


class _Words(NamedTuple):
    """Tokenized texts, dictionary-encoded so that each distinct token is processed once.

    For each token, ``numbers`` holds its index in the ``spellings`` dictionary and ``owners`` the index of its text.
    """

    texts: pa.Array
    spellings: pa.Array
    numbers: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        texts = texts.fill_null("")
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
        return cls(
            texts,
            encoded.dictionary,
            token_ids[non_empty],
            pc.list_parent_indices(tokens).to_numpy()[non_empty],
        )

    def terms(self) -> pa.Array:
        encoded = self._forms().dictionary_encode()
        offsets, term_ids = self._distinct(
            encoded.indices.to_numpy().reshape(2, -1)[:, self.numbers]
        )
        return pa.ListArray.from_arrays(offsets, encoded.dictionary.take(term_ids))

    def view(self, vocabulary: pa.Array) -> pa.Array:
        vocabulary_indices = (
            pc.index_in(self._forms(), vocabulary).fill_null(-1).to_numpy()
        )
        flags = pa.ListArray.from_arrays(
            *self._distinct(vocabulary_indices.reshape(2, -1)[:, self.numbers])
        )
        statistics = self._statistics().astype(np.float32).ravel()
        values = pa.ListArray.from_arrays(
            np.arange(len(self.texts) + 1, dtype=np.int32) * NUM_TEXT_STATISTICS,
            statistics,
        )
        return pa.StructArray.from_arrays([values, flags], ["values", "flags"])

    def _forms(self) -> pa.Array:
        """Return the normalized form of every dictionary entry, followed by all their stems."""
        words = pc.utf8_lower(
            pc.utf8_trim(self.spellings, _PUNCTUATION + string.punctuation)
        )
        return pa.concat_arrays([words, pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)])

    def _distinct(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return Arrow list offsets and values for each text's distinct non-negative ``term_ids``."""
        pairs = np.sort((self.owners << 32 | term_ids)[term_ids >= 0])
        pairs = pairs[run_bounds(pairs)[:-1]]
        return np.searchsorted(pairs >> 32, np.arange(len(self.texts) + 1)).astype(
            np.int32
        ), pairs.astype(np.int32)

    def _statistics(self) -> np.ndarray:
        token_counts = np.bincount(self.owners, minlength=len(self.texts))
        divisor = np.maximum(token_counts, 1)

        def mean(token_values: np.ndarray) -> np.ndarray:
            return np.bincount(self.owners, token_values, len(self.texts)) / divisor

        def map_to_tokens(dictionary_values: pa.Array) -> np.ndarray:
            return dictionary_values.to_numpy(zero_copy_only=False)[self.numbers]

        trimmed = pc.utf8_trim(self.spellings, _PUNCTUATION)
        length = pc.utf8_length(self.spellings)
        trimmed_length = pc.utf8_length(trimmed)
        indicators = [
            pc.utf8_is_alpha(trimmed),
            pc.utf8_is_title(trimmed),
            pc.and_(pc.utf8_is_upper(trimmed), pc.greater(trimmed_length, 1)),
            pc.less_equal(trimmed_length, 3),
            pc.greater(pc.subtract(length, trimmed_length), 1),
            pc.ends_with(self.spellings, "."),
            pc.match_substring_regex(trimmed, "[0-9]"),
            pc.invert(pc.utf8_is_alnum(trimmed)),
        ]
        repeats_previous = (np.diff(self.numbers, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )
        # The square-root transform makes a small fraction of unusual tokens easier to distinguish from zero.
        scaled_ratios = np.sqrt(
            [
                *(mean(map_to_tokens(indicator)) for indicator in indicators),
                mean(repeats_previous),
            ]
        )
        type_token_ratio = np.diff(self._distinct(self.numbers)[0]) / divisor
        line_counts = pc.count_substring(self.texts, "\n").to_numpy() + 1
        log_sizes = np.log1p(
            [
                token_counts,
                token_counts / line_counts,
                mean(map_to_tokens(length)),
                mean(map_to_tokens(trimmed_length)),
            ]
        )
        return np.column_stack([*scaled_ratios, type_token_ratio, *log_sizes])
