"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of a text or a language. The out-of-place distance between a text
and a language sums the rank differences of the text's n-grams. A missing n-gram is penalised by the profile size.

N-grams have one to three characters and come from lower-cased, space-padded words. Each is packed into one integer at
21 bits per code point, so the encoding is collision-free and count ties are broken by length and then by code point.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import quoted
from rotorwatch.llm.batches import run_bounds, expand_ranges, iter_utf8
from rotorwatch.llm.rows import field, prefix_columns, restore_columns
from rotorwatch.operators.ordered import top_n_per_group
from rotorwatch.workspace import materialize, measure_size

UNDETERMINED = "und"
PROFILE_SIZE = 1000
# Caps the broadcast profiles at 64 MiB, enough for four thousand languages.
MAX_PROFILE_ROWS = 1 << 22

_CODE_BITS, _SPACE = 21, ord(" ")
_PIECE_CHARACTERS = 1 << 18
_PENDING_GRAMS = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted model. Persist ``ranks`` (``language, gram, rank_no``, up to ``size`` rows per language) to save it."""

    ranks: DataFrame
    size: int = PROFILE_SIZE

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the nearest language as ``lang_pred`` and its ``score``, based only on each row's full text.

        The score is ``1 - distance / maximum distance``. Ties go to the language that sorts first. Texts that are
        null, empty or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Duplicate rows are preserved, empty input gives empty output, and columns with the same names are overwritten.
        """
        if measure_size(self.ranks).rows > MAX_PROFILE_ROWS:
            raise ValueError(
                f"Over {MAX_PROFILE_ROWS} profile entries; use fewer languages or a smaller size."
            )
        ranks = self.ranks.toArrow().sort_by("gram")
        size = self.size
        languages = pc.unique(ranks["language"]).sort()
        entries = (
            ranks["gram"],
            pc.index_in(ranks["language"], languages),
            ranks["rank_no"],
        )
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (_word_character_mask(), *map(np.asarray, entries))
        )
        language_names = languages.to_pylist()

        def predict_language(text: str) -> tuple[str, float]:
            if not language_names or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            word_mask, *profile_arrays = model_bc.value
            similarities = _profile_similarity(
                _build_profile(text, word_mask, size), *profile_arrays, size
            )
            return language_names[similarities.argmax()], similarities.max()

        @F.arrow_udf("struct<language: string, score: double>")
        def predict_language_udf(texts: pa.Array) -> pa.Array:
            predictions = [
                predict_language(text.decode(errors="replace"))
                for text in iter_utf8(texts)
            ]
            return pa.array(
                predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
            )

        predictions_df = prefix_columns(docs).withColumn(
            "verdict", predict_language_udf(field(text_col))
        )
        return restore_columns(
            predictions_df, lang_pred="verdict.language", score="verdict.score"
        )


def fit_language_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageProfiles:
    """Rank each language's n-grams by frequency over the full text of all its documents.

    Counts are pre-aggregated before the shuffle, so the input may be skewed by language. Rows with a null language or
    no words are skipped, duplicate rows each count, and other columns are ignored. Empty input gives an empty model.
    """
    if size < 1:
        raise ValueError(f"A profile needs at least one n-gram, not {size}.")
    word_mask_bc = docs.sparkSession.sparkContext.broadcast(_word_character_mask())

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counters = defaultdict(_NgramCounter)
            for language, text in zip(
                batch["language"].to_pylist(), iter_utf8(batch["text"])
            ):
                counters[language].add(
                    text.decode(errors="replace"), word_mask_bc.value
                )
            for language, counter in counters.items():
                grams, counts = counter.totals()
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )

    labelled = docs.select(
        F.col(quoted(language_col)).cast("string"), quoted(text_col)
    ).toDF("language", "text")
    partial_counts = labelled.dropna().mapInArrow(
        count_ngrams, "language string, gram long, count long"
    )
    total_counts = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    ranks = top_n_per_group(
        total_counts, ["language"], [F.desc("count"), "gram"], size
    ).drop("count")
    return LanguageProfiles(materialize(ranks), size)


def decode_ngram(gram: int) -> str:
    """Decode a packed n-gram into a readable string."""
    codes = (gram >> shift * _CODE_BITS & (1 << _CODE_BITS) - 1 for shift in (2, 1, 0))
    return "".join(chr(code) for code in codes if code)


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean mask of Unicode letters and marks, indexed by code point."""
    return np.array(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ]
    )


class _NgramCounter:
    """N-gram counter whose memory use is roughly proportional to the number of distinct n-grams."""

    def __init__(self):
        self._grams = self._counts = np.empty(0, np.int64)
        self._pending: list[np.ndarray] = []
        self._pending_size = 0

    def add(self, text: str, word_mask: np.ndarray) -> None:
        padded = f" {text.lower()} "
        for start in range(0, len(padded) - 2, _PIECE_CHARACTERS):
            codes = np.frombuffer(
                padded[start : start + _PIECE_CHARACTERS + 2].encode("utf-32-le"), "<u4"
            )
            in_word = word_mask.take(codes)
            codes = np.where(in_word, codes, _SPACE).astype(np.int64)
            positions = np.flatnonzero(in_word[1:-1])
            left = codes.take(positions)
            centre = codes[1:].take(positions)
            right = codes[2:].take(positions)
            bigrams = left << _CODE_BITS | centre
            grams = (
                centre,
                bigrams,
                centre[right == _SPACE] << _CODE_BITS | _SPACE,
                bigrams << _CODE_BITS | right,
            )
            self._pending += grams
            self._pending_size += sum(map(len, grams))
            if self._pending_size > max(_PENDING_GRAMS, len(self._grams)):
                self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge any pending n-grams and return the distinct n-grams in ascending order with their counts."""
        if self._pending_size:
            grams, counts = np.unique(np.concatenate(self._pending), return_counts=True)
            if len(self._grams):
                grams = np.append(self._grams, grams)
                counts = np.append(self._counts, counts)
                order = np.argsort(grams, kind="stable")
                run_starts = run_bounds(grams[order])[:-1]
                grams = grams[order[run_starts]]
                counts = np.add.reduceat(counts[order], run_starts)
            self._grams, self._counts, self._pending, self._pending_size = (
                grams,
                counts,
                [],
                0,
            )
        return self._grams, self._counts


def _build_profile(text: str, word_mask: np.ndarray, size: int) -> np.ndarray:
    counter = _NgramCounter()
    counter.add(text, word_mask)
    grams, counts = counter.totals()
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _profile_similarity(
    profile: np.ndarray,
    grams: np.ndarray,
    languages: np.ndarray,
    ranks: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return ``1 - distance / maximum distance`` per language, computed from the n-grams shared with ``profile``."""
    text_ranks, matches = expand_ranges(
        np.searchsorted(grams, profile), np.searchsorted(grams, profile, "right")
    )
    match_scores = size - np.abs(ranks[matches] - 1 - text_ranks)
    return np.bincount(languages[matches], match_scores, minlength=1) / (
        size * len(profile)
    )
