"""Tests for the quality classifier. All documents built here, including the low-quality ones, are synthetic."""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from rotorwatch.llm.logistic import Linear, ViewShape, SparseMatrix
from rotorwatch.llm.quality import CoTrainingOptions, fit_quality_model
from rotorwatch.llm.queries import quality_model, quality_verdicts
from rotorwatch.sources.tables import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    sorted_rows,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def junk(words: int, seed: object) -> str:
    return prose(words, seed).upper().replace(" ", "!! ")


def test_logistic_regression_recovers_coefficients_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(1)
    features = np.array(
        [rng.normal(50, 10, 40_000), np.ones(40_000), rng.random(40_000) < 0.3],
        np.float32,
    ).T
    labels = (
        rng.random(40_000) < 1 / (1 + np.exp(5 - features @ [0.1, 0, -2]))
    ).astype(int)
    model = Linear.fit(ViewShape(2, 1), features, labels, penalty=1.0)
    assert [*model.weights, model.bias] == pytest.approx([0.1, 0, -2, -5], rel=0.06)
    calibrated_model = Linear(
        model.shape, 4 * model.weights, 4 * model.bias + 1
    ).calibrated(features, labels)
    assert [*calibrated_model.weights, calibrated_model.bias] == pytest.approx(
        [*model.weights, model.bias], rel=0.01
    )


def test_sparse_matrix_multiplication_matches_dense():
    rng = np.random.default_rng(1)
    values = rng.random((50, 2))
    flags = rng.random((50, 9)) < 0.15
    flag_mask = np.arange(9) % 4 > 0
    views = pa.chunked_array(
        [
            [
                {"values": row, "flags": np.flatnonzero(row_flags)}
                for row, row_flags in zip(values, flags)
            ]
        ]
    )
    sparse = SparseMatrix(ViewShape(2, 9), views, flag_mask)
    dense = np.column_stack([values, flags & flag_mask])
    right_vector = rng.random(11)
    left_vector = rng.random(50)
    assert sparse @ right_vector == pytest.approx(
        dense @ right_vector
    ) and left_vector @ sparse == pytest.approx(left_vector @ dense)


def test_learns_hundreds_of_toxic_words(spark):
    # The toxic words are synthetic. The "z" prefix keeps their stems from colliding with those of other words.
    toxic_words = [f"z{word}" for word in prose(400, "insults").split()]

    def make_text(doc_id: int) -> str:
        return f"{prose(6, doc_id)} {prose(1, -doc_id) if doc_id % 3 else toxic_words[doc_id // 3 % len(toxic_words)]}"

    docs = make_documents_df(spark, [(n, make_text(n)) for n in range(24_000)])
    labels = make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(24_000)])
    model = fit_quality_model(
        docs, labels, options=CoTrainingOptions(max_labelled=24_000, rounds=0)
    )
    holdout_ids = range(24_000, 25_200)
    filtered_df = model.filter(
        make_documents_df(spark, [(n, make_text(n)) for n in holdout_ids])
    ).select("doc_id")
    assert set(toxic_words) <= set(model.vocabulary) and sorted_rows(filtered_df) == [
        (n,) for n in holdout_ids if n % 3
    ]


def test_rejects_low_quality_and_toxic_holdout_documents_with_calibrated_scores(
    spark, data_root
):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = quality_model(
        docs.repartition(8), labels.where("doc_id % 3 != 0")
    ).score(docs.join(labels, "doc_id"))
    holdout = scored_df.where("doc_id % 3 = 0").drop("text").toPandas()
    assert holdout.keep[(holdout.quality == 1) & (holdout.toxic == 0)].mean() > 0.99
    assert (
        holdout.keep[holdout.quality == 0].mean() < 0.1
        and holdout.keep[holdout.toxic == 1].mean() < 0.05
    )
    assert ((holdout.quality_score - holdout.quality) ** 2).mean() < 0.02
    assert holdout.quality_score.mean() == pytest.approx(
        holdout.quality.mean(), abs=0.015
    )


def test_classifies_every_document(spark, corpus_dir):
    verdicts = {
        row.doc_id: row.keep
        for row in quality_verdicts(spark, str(corpus_dir)).collect()
    }
    assert set(verdicts) == {
        doc_id for (doc_id,) in read_stored_rows(corpus_dir, "documents", "doc_id")
    }
    labels = read_stored_rows(corpus_dir, "labels", "doc_id", "quality", "toxic")
    assert (
        np.mean(
            [
                verdicts[doc_id] == (quality and not toxic)
                for doc_id, quality, toxic in labels
            ]
        )
        > 0.96
    )


def test_co_training_teaches_both_views_features_absent_from_labelled_data(spark):
    """Labelled rows have one source and one marker word per class. Unlabelled rows pair each with a new word or source."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(3000):
        class_name = ("bad", "good")[doc_id % 2]
        word, source = (
            ("known", "known")
            if doc_id < 300
            else rng.choice([("known", "new"), ("new", "known")])
        )
        # The new words differ in case between classes, which the text view can learn without a vocabulary.
        marker_word = (
            f"known{class_name}"
            if word == "known"
            else {"good": "newword", "bad": "NEWWORD"}[class_name]
        )
        rows.append(
            (doc_id, f"{marker_word} {prose(5, doc_id)}", f"{source} {class_name}")
        )
        labels += [(doc_id, doc_id % 2)] * (doc_id < 300)
    holdout_rows = [
        (1, f"NEWWORD {prose(5, 'p')}", "unseen"),
        (2, prose(6, "p"), "new bad"),
        (3, prose(6, "p"), "new good"),
    ]

    def fit_and_score(rounds: int) -> list[float]:
        options = CoTrainingOptions(rounds=rounds, number_cols=())
        model = fit_quality_model(
            make_documents_df(spark, rows),
            make_labels_df(spark, labels),
            options=options,
        )
        return [
            row.quality_score
            for row in model.score(make_documents_df(spark, holdout_rows))
            .orderBy("doc_id")
            .collect()
        ]

    assert all(0.1 < score < 0.9 for score in fit_and_score(rounds=0))
    uppercase_score, bad_source_score, good_source_score = fit_and_score(rounds=2)
    assert (
        uppercase_score < 0.02 and bad_source_score < 0.7 and good_source_score > 0.98
    )


def test_text_view_learns_words_absent_from_labelled_documents(spark):
    """Only the source separates the classes in the labelled data. Unlabelled documents from the bad source share a word."""
    suffixes = [
        "casino" if n >= 300 and n % 2 == 0 else prose(1, -n) for n in range(900)
    ]
    rows = [
        (n, f"{prose(8, n)} {suffix}", ("bad", "good")[n % 2])
        for n, suffix in enumerate(suffixes)
    ]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(300)])
    model = fit_quality_model(
        make_documents_df(spark, rows),
        labels,
        options=CoTrainingOptions(rounds=1, number_cols=()),
    )
    holdout_df = make_documents_df(
        spark,
        [
            (1, f"{prose(8, 'p')} casino", "unseen"),
            (2, f"{prose(8, 'p')} garden", "unseen"),
        ],
    )
    assert "casino" in model.vocabulary and [
        row.doc_id for row in model.filter(holdout_df).collect()
    ] == [2]


def test_labelled_sample_is_bounded_and_model_is_independent_of_partitioning(
    spark, as_if_large, monkeypatch
):
    rows = [(n, (prose if n % 4 else junk)(20, n)) for n in range(600)]
    labels = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(500)])
    options = CoTrainingOptions(100, 1, 50)
    monkeypatch.setattr(Linear, "fit", Mock(wraps=Linear.fit))
    first, second = (
        sorted_rows(fit_quality_model(docs, labels, options=options).score(docs))
        for docs in (
            make_documents_df(spark, rows),
            make_documents_df(spark, rows[::-1], partitions=7),
        )
    )
    assert first == second and all(
        keep == (doc_id % 4 > 0) for doc_id, *_, keep in first
    )
    sample_sizes = [len(call.args[1]) for call in Linear.fit.call_args_list]
    assert sample_sizes[0] <= 100 and sample_sizes[0] < max(sample_sizes) < 200


def test_null_labels_add_no_vocabulary_for_their_criterion(spark):
    rows = [(n, prose(30, n) + " nitwit" * (n % 4 == 0)) for n in range(200)]
    labels = [(n, 1, None if n >= 150 else int(n % 4 > 0)) for n in range(200)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, civility int")
    model = fit_quality_model(
        make_documents_df(spark, rows),
        labels,
        ["quality", "civility"],
        CoTrainingOptions(rounds=0),
    )
    assert (
        model.vocabulary == ("nitw", "nitwit")
        and model.filter(make_documents_df(spark, rows)).count() == 150
    )


def test_handles_edge_case_rows_and_labels_with_conflicting_columns(spark):
    rows = make_edge_case_rows() + [
        (n, (prose if n % 4 else junk)(20, n), "web") for n in range(100, 200)
    ]
    edge_case_labels = [(None, 1), (1, 0), (2, None), (5, 1), (5, 0), (7, 1), (999, 1)]
    labels = make_labels_df(
        spark, edge_case_labels + [(n, int(n % 4 > 0)) for n in range(100, 200)]
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "Keep", "quality", "labels", "text_view"
    )
    model = fit_quality_model(
        docs,
        with_conflicting_columns(labels, "text"),
        options=CoTrainingOptions(rounds=1),
    )
    scored_df = model.score(docs)
    filtered_df = model.filter(docs)
    assert scored_df.where("quality_score BETWEEN 0 AND 1").count() == len(rows)
    assert sorted_rows(filtered_df.select("doc_id")) == sorted_rows(
        scored_df.where("keep").select("doc_id")
    )
    assert filtered_df.columns == docs.columns
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_keeps_all_documents_when_trained_without_negative_examples(spark, labels):
    docs = make_documents_df(
        spark, [(1, "some text"), (2, "more text"), (3, junk(9, 3))]
    )
    assert (
        fit_quality_model(
            docs, make_labels_df(spark, labels), options=CoTrainingOptions(rounds=1)
        )
        .filter(docs)
        .count()
        == 3
    )
