"""Language identification tests. The sentences defined here are synthetic."""

import unicodedata
import zlib
from collections import Counter, defaultdict

import pytest

from rotorwatch.llm import language
from rotorwatch.llm.language import (
    LanguageProfiles,
    fit_language_profiles,
    decode_ngram,
)
from rotorwatch.llm.queries import predicted_languages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

SENTENCES = [
    (
        "en",
        "The weather is rather nice this morning, and the children are playing with their neighbours.",
    ),
    (
        "de",
        "Das Wetter ist heute schön, und die Kinder spielen draußen mit ihren Nachbarn.",
    ),
    ("ru", "Сегодня хорошая погода, и дети играют на улице со своими соседями."),
    ("hi", "आज मौसम अच्छा है और बच्चे अपने पड़ोसियों के साथ खेल रहे हैं।"),
    ("zh", "今天天气很好，孩子们和邻居在外面玩。𠀀"),
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def reference_ngram_counts(text: str | None) -> Counter:
    normalised_text = "".join(
        c if unicodedata.category(c)[0] in "LM" else " " for c in (text or "").lower()
    )
    counts = Counter()
    for word, frequency in Counter(normalised_text.split()).items():
        for size in (1, 2, 3):
            for start in range(len(word) + 3 - size):
                counts[f" {word} "[start : start + size]] += frequency
    del counts[" "]
    return counts


def reference_ngram_ranks(counts: Counter, profile_size: int) -> dict[str, int]:
    sorted_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:profile_size], 1)}


def reference_profiles(rows, profile_size: int) -> dict[str, dict[str, int]]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        if lang is not None:
            counts_by_lang[lang].update(reference_ngram_counts(text))
    return {
        lang: reference_ngram_ranks(counts, profile_size)
        for lang, counts in counts_by_lang.items()
        if counts
    }


def reference_detect_language(
    text: str | None, profiles: dict, profile_size: int
) -> tuple[str, float]:
    if not any(c.isalpha() for c in text or ""):
        return "und", 0.0
    doc_ranks = reference_ngram_ranks(reference_ngram_counts(text), profile_size)
    distance, lang = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else profile_size
                for ngram, rank in doc_ranks.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (profile_size * len(doc_ranks))


def test_predictions_match_reference_and_are_accurate_on_held_out_documents(
    spark, corpus_dir
):
    docs = read_stored_rows(corpus_dir, "documents", "doc_id", "lang", "text")
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, *_ in docs
    }
    profiles = reference_profiles(
        [row for doc_id, *row in docs if not held_out[doc_id]], language.PROFILE_SIZE
    )
    expected = {
        doc_id: reference_detect_language(text, profiles, language.PROFILE_SIZE)
        for doc_id, _, text in docs
    }
    predictions_df = predicted_languages(spark, str(corpus_dir))
    assert_same_rows(
        predictions_df.collect(),
        [(doc_id, held_out[doc_id], *expected[doc_id]) for doc_id in expected],
    )
    correct = [
        expected[doc_id][0] == lang for doc_id, lang, _ in docs if held_out[doc_id]
    ]
    assert sum(correct) / len(correct) > 0.95


def test_saved_model_identifies_unseen_texts_in_five_languages_without_shuffle(
    spark, tmp_path
):
    fit_language_profiles(make_labelled_df(spark, SENTENCES)).ranks.write.parquet(
        str(tmp_path / "model")
    )
    unseen_rows = [
        ("en", "WHETHER THEY THINK"),
        ("de", "die schönen Spiele"),
        ("ru", "Погода"),
    ]
    unseen_rows += [("hi", "बच्चा"), ("zh", "天气")]
    predictions_df = LanguageProfiles(
        spark.read.parquet(str(tmp_path / "model"))
    ).identify(make_labelled_df(spark, unseen_rows))
    assert all(
        row.lang == row.lang_pred and 0 < row.score < 1
        for row in predictions_df.collect()
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_handles_edge_case_rows_ties_long_texts_and_conflicting_columns(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(language, "_PIECE_CHARACTERS", 1001)
    rows = [(source, text) for _, text, source in make_edge_case_rows()] + SENTENCES * 2
    rows += [
        ("twin b", "qq xx"),
        ("twin a", "qq xx"),
        ("digits", "12 ½ ́"),
        (None, "ᚠᚢᚦ"),
    ]
    docs_df = with_conflicting_columns(
        make_labelled_df(spark, rows),
        "Score",
        "lang_pred",
        "verdict",
        "language",
        "gram",
    )
    model = fit_language_profiles(docs_df, size=60)
    profiles = reference_profiles(rows, 60)
    fitted_ranks = {
        (lang, decode_ngram(ngram)): rank for lang, ngram, rank in model.ranks.collect()
    }
    assert fitted_ranks == {
        (lang, ngram): rank
        for lang, ranks in profiles.items()
        for ngram, rank in ranks.items()
    }
    predictions_df = model.identify(docs_df)
    expected = [
        (lang, *reference_detect_language(text, profiles, 60)) for lang, text in rows
    ]
    assert_same_rows(
        predictions_df.select("lang", "lang_pred", "score").collect(), expected
    )
    assert expected[-4:] == [
        ("twin b", "twin a", 1),
        ("twin a", "twin a", 1),
        ("digits", "und", 0),
        (None, "Z", 0),
    ]
    assert_conflicting_columns_preserved(predictions_df)


def test_handles_empty_tables_and_rejects_profiles_too_large_to_broadcast(
    spark, monkeypatch
):
    docs_df = make_labelled_df(spark, SENTENCES)
    empty_df = make_labelled_df(spark, [])
    assert {
        row[2:] for row in fit_language_profiles(empty_df).identify(docs_df).collect()
    } == {("und", 0.0)}
    model = fit_language_profiles(docs_df)
    assert model.identify(empty_df).collect() == []
    monkeypatch.setattr(language, "MAX_PROFILE_ROWS", 10)
    with pytest.raises(ValueError, match="fewer languages"):
        model.identify(docs_df)
