"""Compare co-training with a dense NumPy reference implementation on synthetic documents."""

import math
import random
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.llm.quality import (
    CALIBRATION_SHARE,
    METADATA,
    MIN_ASSOCIATION,
    PENALTY,
    TEXT,
    CoTrainingOptions,
    fit_quality_model,
)
from rotorwatch.llm.views import STEM_LENGTH, NUM_TEXT_STATISTICS, text_view
from tests.llm.corpus import make_documents_df, prose


class Document(NamedTuple):
    doc_id: int
    text: str
    source: str
    statistics: list[float]
    held_out: bool
    draw: float

    @property
    def terms(self) -> set[str]:
        return {
            term
            for word in self.text.lower().split()
            for term in (word, word[:STEM_LENGTH])
        }


Examples = list[tuple[Document, int]]


def logit(prob):
    return np.log(prob / (1 - prob))


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_penalised_model(design_matrix, examples: Examples, offset, penalty):
    labels = np.array([label for _, label in examples])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        probs = sigmoid(offset + design_matrix @ weights)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + penalty * np.eye(len(weights))
        weights -= (
            np.linalg.solve(
                hessian, design_matrix.T @ (probs - labels) + penalty * weights
            )
            / 2
        )
    return weights


def fit_calibrated_classifier(
    extract_features,
    num_scaled: int,
    penalty: float,
    training: Examples,
    held_out: Examples,
    prior: float,
):
    """Fit and calibrate a classifier, returning a function that maps documents to log-odds.

    The first ``num_scaled`` features are standardised; the rest are only centred.
    """
    training_matrix = np.array([extract_features(doc) for doc, _ in training], float)
    scale = np.ones(training_matrix.shape[1])
    scale[:num_scaled] = [
        1 / column.std() if np.ptp(column) else 0
        for column in training_matrix.T[:num_scaled]
    ]

    def build_design_matrix(docs):
        matrix = np.array([extract_features(doc) for doc in docs], float)
        return np.column_stack(
            [(matrix - training_matrix.mean(0)) * scale, np.ones(len(docs))]
        )

    def predict_margins(docs):
        return logit(prior) + build_design_matrix(docs) @ weights

    weights = fit_penalised_model(
        build_design_matrix([doc for doc, _ in training]),
        training,
        logit(prior),
        penalty,
    )
    held_out_margins = predict_margins([doc for doc, _ in held_out])
    slope_delta, intercept = fit_penalised_model(
        np.column_stack([held_out_margins, np.ones(len(held_out_margins))]),
        held_out,
        held_out_margins,
        1.0,
    )
    return lambda docs: predict_margins(docs) * (1 + slope_delta) + intercept


def select_informative_terms(examples: Examples) -> list[str]:
    labelled_terms = [(doc.terms, label) for doc, label in examples]

    def g_statistic(term: str) -> float:
        observed = np.bincount(
            [2 * (term in terms) + label for terms, label in labelled_terms],
            minlength=4,
        ).reshape(2, 2)
        expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
        return 2 * sum(
            count * math.log(count / mean)
            for count, mean in zip(observed.flat, expected.flat)
            if count
        )

    return sorted(
        term
        for term in set().union(*(terms for terms, _ in labelled_terms))
        if g_statistic(term) >= MIN_ASSOCIATION
    )


def deduplicate_by_text(examples: Examples) -> Examples:
    return list({doc.text: (doc, label) for doc, label in reversed(examples)}.values())


def reference_co_training(
    docs: list[Document], labels: dict[int, int], options: CoTrainingOptions
):
    """Return the final vocabulary and each document's predicted probability. ``docs`` must be sorted by ID."""
    labelled = deduplicate_by_text(
        [(doc, labels[doc.doc_id]) for doc in docs if doc.doc_id in labels]
    )
    unlabelled = [doc for doc in docs if doc.doc_id not in labels]
    training, held_out = (
        [pair for pair in labelled if pair[0].held_out == is_held_out]
        for is_held_out in (False, True)
    )
    prior = (sum(label for _, label in labelled) + 1) / (len(labelled) + 2)
    sources = sorted({doc.source for doc in docs})

    def fit_text_model(pseudo_labels: Examples, vocabulary: list[str]):
        def extract_features(doc: Document) -> list[float]:
            return [*doc.statistics, *(term in doc.terms for term in vocabulary)]

        return fit_calibrated_classifier(
            extract_features,
            NUM_TEXT_STATISTICS,
            PENALTY[TEXT],
            training + pseudo_labels,
            held_out,
            prior,
        )

    def fit_source_model(pseudo_labels: Examples):
        def extract_features(doc: Document) -> list[bool]:
            return [doc.source == source for source in sources]

        return fit_calibrated_classifier(
            extract_features,
            0,
            PENALTY[METADATA],
            training + pseudo_labels,
            held_out,
            prior,
        )

    def sample_pseudo_labels(teacher, quota: int) -> Examples:
        sampled = {}
        for label, sign, class_prior in ((1, 1, prior), (0, -1, 1 - prior)):
            confident_docs = [
                doc
                for doc, log_odds in zip(unlabelled, teacher(unlabelled))
                if min(sign * log_odds, sign * (log_odds - logit(prior)))
                >= logit(options.confidence)
            ]
            sampled |= {
                doc.draw: (doc, label)
                for doc in confident_docs
                if doc.draw * len(confident_docs) < quota * class_prior
            }
        return [sampled[draw] for draw in sorted(sampled)]

    vocabulary, text_pseudo_labels = select_informative_terms(training), []
    text_model, source_model = fit_text_model([], vocabulary), fit_source_model([])
    for round_no in range(1, options.rounds + 1):
        text_pseudo_labels, source_pseudo_labels = (
            sample_pseudo_labels(teacher, round_no * options.labels_per_round)
            for teacher in (source_model, text_model)
        )
        text_model, source_model = fit_text_model(
            text_pseudo_labels, vocabulary
        ), fit_source_model(source_pseudo_labels)
    vocabulary = select_informative_terms(
        training + deduplicate_by_text(text_pseudo_labels)
    )
    text_model = fit_text_model(deduplicate_by_text(text_pseudo_labels), vocabulary)
    return vocabulary, sigmoid(text_model(docs) + source_model(docs) - logit(prior))


def test_co_training_probabilities_match_reference(spark, as_if_large):
    """Unlabelled rows add a new word or source per class. A third of all rows share a text; some are duplicated."""
    rng, rows, labels = random.Random(3), [], {}
    for doc_id in range(1500):
        is_good = doc_id % 3 > 0 and rng.random() < 0.55
        class_name = "fine" if is_good else "spam"
        word, source = (
            ("old", "old")
            if doc_id < 600
            else rng.choice([("old", "new"), ("new", "old")])
        )
        text = (
            f"{word}{class_name} {prose(5, doc_id)}"
            if doc_id % 3
            else f"oldspam {prose(5, 'copied')}"
        )
        rows += [(doc_id, text, f"{source} {class_name}")] * (
            2 if doc_id % 50 == 1 else 1
        )
        labels |= {doc_id: int(is_good)} if doc_id < 600 else {}
    docs_df = make_documents_df(spark, rows)
    options = CoTrainingOptions(rounds=2, labels_per_round=100, number_cols=())
    features_df = docs_df.select(
        "doc_id",
        "text",
        "source",
        text_view(F.col("text"), ())["values"],
        uniform(options.seed, "calibration", "doc_id") < CALIBRATION_SHARE,
        uniform(options.seed, "lesson", "doc_id", "text"),
    )
    reference_docs = sorted(Document(*row) for row in features_df.collect())
    vocabulary, expected_probs = reference_co_training(reference_docs, labels, options)
    _, baseline_probs = reference_co_training(
        reference_docs, labels, CoTrainingOptions(rounds=0)
    )

    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels.items(), "doc_id long, quality int"),
        options=options,
    )
    scored_rows = sorted(
        model.score(docs_df).select("doc_id", "quality_score").collect()
    )
    assert list(model.vocabulary) == vocabulary and "newspam" in vocabulary
    assert [prob for _, prob in scored_rows] == pytest.approx(expected_probs, abs=0.001)
    assert [logit(prob) for _, prob in scored_rows] == pytest.approx(
        logit(expected_probs), abs=0.05
    )
    # The co-training rounds shift the log-odds by far more than the tolerance above.
    assert np.abs(logit(expected_probs) - logit(baseline_probs)).max() > 2
