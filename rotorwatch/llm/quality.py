"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses only text features and another only metadata features. In each round, both pseudo-label the
unlabelled documents they score with high confidence, and each is refitted with a sample of the other's pseudo-labels.
Every fit is calibrated on held-out labels. The final score sums the two log-odds, assuming the views are conditionally
independent given the label.

The rounds use the vocabulary of the labelled documents to avoid re-reading any text. For the final fit, the vocabulary
is reselected with the documents pseudo-labelled by the metadata view, which adds terms absent from the labelled data.

Multiple criteria, such as quality and civility, are trained together in the same passes over the corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.functions.numbers import quoted
from rotorwatch.llm.logistic import Linear, ViewShape, SparseMatrix
from rotorwatch.llm.rows import field, prefix_columns, restore_columns
from rotorwatch.llm.views import (
    METADATA_SLOTS,
    NUM_TEXT_STATISTICS,
    distinct_terms,
    metadata_view,
    text_view,
)
from rotorwatch.operators.split import bounded_sample
from rotorwatch.workspace import materialize

TEXT, METADATA = VIEWS = ("text_view", "metadata_view")
OTHER_VIEW = {TEXT: METADATA, METADATA: TEXT}

CALIBRATION_SHARE = 0.2
PENALTY = {TEXT: 1.0, METADATA: 10.0}
# Minimum G statistic against a label for a term to enter the vocabulary. One term in 10,000 reaches it by chance.
MIN_ASSOCIATION = 15.0

_DEDUP_SLICES = 32
_Classifiers = dict[tuple[int, str], Linear]


@dataclass(frozen=True)
class CoTrainingOptions:
    """Co-training settings. Classifiers are fitted in memory on a bounded number of rows.

    ``max_labelled`` caps the random sample of labelled documents; the rest are treated as unlabelled. Each round
    scores all unlabelled documents and gives each classifier about ``labels_per_round`` more pseudo-labels from the
    other view. A pseudo-label requires a probability of at least ``confidence`` for its class, under both the observed
    and a uniform class prior. Every term associated with a criterion in these rows gets a weight.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    labels_per_round: int = 1_000
    confidence: float = 0.9
    seed: int = 42
    id_col: str = "doc_id"
    text_col: str = "text"
    category_cols: tuple[str, ...] = ("source", "lang")
    number_cols: tuple[str, ...] = ("n_chars",)

    def __post_init__(self):
        if not 0.5 < self.confidence < 1:
            raise ValueError(
                f"The confidence must lie between 0.5 and 1, not {self.confidence}."
            )

    def metadata(self) -> Column:
        return metadata_view(
            list(map(field, self.category_cols)), list(map(field, self.number_cols))
        )


@dataclass(frozen=True)
class QualityModel:
    """Calibrated classifiers keyed by criterion index and view, with each criterion's prior log-odds."""

    options: CoTrainingOptions
    criteria: tuple[str, ...]
    vocabulary: tuple[str, ...]
    classifiers: _Classifiers
    prior_log_odds: tuple[float, ...]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``<criterion>_score`` probability per criterion and a ``keep`` flag, true if all reach ``threshold``.

        Rows are scored independently and without truncation, so null ids and duplicates have no effect. Empty input
        gives empty output. Null text is scored as empty, and null metadata as a distinct value. The added columns
        replace existing columns of the same name.
        """
        scores = {
            f"{name}_score": F.col("chances")[i] for i, name in enumerate(self.criteria)
        }
        return restore_columns(
            self._with_chances(docs), **scores, keep=F.array_min("chances") >= threshold
        )

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the input rows, unchanged, that :meth:`score` flags as ``keep``."""
        return restore_columns(
            self._with_chances(docs).filter(F.array_min("chances") >= threshold)
        )

    def _with_chances(self, docs: DataFrame) -> DataFrame:
        views = {
            TEXT: text_view(field(self.options.text_col), self.vocabulary),
            METADATA: self.options.metadata(),
        }
        log_odds = [
            sum(self.classifiers[i, view].log_odds(F.col(view)) for view in VIEWS)
            - prior
            for i, prior in enumerate(self.prior_log_odds)
        ]
        probabilities = F.array(*((1 + F.tanh(logit / 2)) / 2 for logit in log_odds))
        return (
            prefix_columns(docs).withColumns(views).withColumn("chances", probabilities)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    criteria: Sequence[str] = ("quality",),
    options: CoTrainingOptions = CoTrainingOptions(),
) -> QualityModel:
    """Co-train a model on ``docs``. ``labels`` has the id column and one column per criterion, where 1 is positive.

    Null labels and labels for null or unknown ids are ignored, and conflicting labels resolve to 0. Examples are
    deduplicated by id and by text so that duplicates cannot dominate training. With no labels, all scores are 0.5.
    """
    corpus = prefix_columns(docs).select(
        field(options.id_col).alias("id"),
        field(options.text_col).alias("text"),
        options.metadata().alias(METADATA),
    )
    label_sample = F.broadcast(_sample_labels(corpus, labels, criteria, options))
    labelled = _deduplicate_texts(corpus.join(label_sample, "id"), "id")
    labelled_texts = labelled.filter("NOT held_out").select("text", "labels")
    learner = _Learner(
        labelled, _select_informative_terms(labelled_texts, len(criteria)), options
    )
    classifiers = learner.fit(TEXT) | learner.fit(METADATA)
    if options.rounds:
        unlabelled = corpus.join(label_sample, "id", "anti").withColumn(
            "draw", uniform(options.seed, "lesson", "id", "text")
        )
        features = materialize(unlabelled.select("draw", *learner.views))
        for round_no in range(1, options.rounds + 1):
            quota = round_no * options.labels_per_round
            pseudo_labels = _sample_pseudo_labels(
                features, classifiers, learner.priors, quota, options.confidence
            )
            classifiers = learner.fit(TEXT, pseudo_labels[TEXT]) | learner.fit(
                METADATA, pseudo_labels[METADATA]
            )
        if pseudo_labels[TEXT].num_rows:
            pseudo_labelled = _with_texts(pseudo_labels[TEXT], unlabelled)
            texts = labelled_texts.unionByName(pseudo_labelled.select("text", "labels"))
            learner = _Learner(
                labelled, _select_informative_terms(texts, len(criteria)), options
            )
            pseudo_examples = pseudo_labelled.select(
                "draw", "criterion", "labels", *learner.views
            ).toArrow()
            classifiers |= learner.fit(
                TEXT, _sort_table(pseudo_examples, "draw", "criterion")
            )
    return QualityModel(
        options,
        tuple(criteria),
        learner.vocabulary,
        classifiers,
        tuple(map(_logit, learner.priors)),
    )


class _Learner:
    """Fits calibrated classifiers on the labelled sample, using each criterion's ``terms`` as text features."""

    def __init__(
        self, labelled: DataFrame, terms: list[set[str]], options: CoTrainingOptions
    ):
        self.vocabulary = tuple(sorted(set().union(*terms)))
        self.views = [text_view(F.col("text"), self.vocabulary).alias(TEXT), METADATA]
        examples = (
            labelled.select("id", "held_out", "labels", *self.views)
            .toArrow()
            .sort_by("id")
        )
        self.priors = [_positive_rate(examples, i) for i in range(len(terms))]
        self._terms = terms
        self._held_out = examples.filter(examples["held_out"])
        self._training = examples.filter(pc.invert(examples["held_out"]))
        self._shapes = {
            TEXT: ViewShape(NUM_TEXT_STATISTICS, len(self.vocabulary)),
            METADATA: ViewShape(len(options.number_cols), METADATA_SLOTS),
        }

    def fit(self, view: str, *pseudo_labels: pa.Table) -> _Classifiers:
        shape, classifiers = self._shapes[view], {}
        for i, prior in enumerate(self.priors):
            term_mask = (
                np.array([term in self._terms[i] for term in self.vocabulary], bool)
                if view == TEXT
                else None
            )
            features, labels = _labelled_examples(
                [self._training, *pseudo_labels], i, view, shape, term_mask
            )
            model = Linear.fit(shape, features, labels, PENALTY[view], _logit(prior))
            classifiers[i, view] = model.calibrated(
                *_labelled_examples([self._held_out], i, view, shape, term_mask)
            )
        return classifiers


def _sample_labels(
    docs: DataFrame,
    labels: DataFrame,
    criteria: Sequence[str],
    options: CoTrainingOptions,
) -> DataFrame:
    """Return ``id, labels, held_out`` for a sample of at most ``max_labelled`` documents."""
    label_aggs = [
        F.min((F.col(quoted(name)).cast("double") > 0).cast("int")) for name in criteria
    ]
    merged = labels.groupBy(F.col(quoted(options.id_col)).alias("id")).agg(
        F.array(*label_aggs).alias("labels")
    )
    valid = materialize(
        merged.filter("array_max(labels) IS NOT NULL").join(
            docs.select("id").distinct(), "id", "semi"
        )
    )
    sample = bounded_sample(
        valid, options.max_labelled, uniform(options.seed, "example", "id")
    )
    return materialize(
        sample.withColumn(
            "held_out", uniform(options.seed, "calibration", "id") < CALIBRATION_SHARE
        )
    )


def _deduplicate_texts(sample: DataFrame, id_col: str, *group_cols: str) -> DataFrame:
    """Deduplicate each group by ``id_col`` and then by text, keeping the smallest id, and materialize the result.

    Texts are compared by hash, with a salted pre-aggregation to limit skew. The sample's id limit bounds the broadcast.
    """
    keys = [id_col, *group_cols]
    deduped = materialize(
        sample.groupBy(*keys)
        .agg(F.min(F.struct(*sample.columns)).alias("least"))
        .select("least.*")
    )
    hashed = deduped.withColumns(
        {"hash": F.xxhash64("text"), "salt": F.spark_partition_id() % _DEDUP_SLICES}
    )
    min_id = F.min(id_col).alias(id_col)
    canonical_ids = (
        hashed.groupBy("hash", *group_cols, "salt")
        .agg(min_id)
        .groupBy("hash", *group_cols)
        .agg(min_id)
    )
    return materialize(
        deduped.join(F.broadcast(canonical_ids.select(*keys)), keys, "semi")
    )


def _select_informative_terms(examples: DataFrame, num_criteria: int) -> list[set[str]]:
    """Select the terms associated with each criterion, using a G-test on the 2x2 term/label contingency table."""
    exploded = examples.select(
        "text", F.posexplode("labels").alias("criterion", "met")
    ).dropna(subset="met")
    totals = exploded.groupBy("criterion").agg(
        F.count("*").alias("all"), F.sum("met").alias("all_met")
    )
    labels = [F.col("labels")[i] for i in range(num_criteria)]
    counts = [
        F.struct(F.count(label).alias("seen"), F.count_if(label == 1).alias("seen_met"))
        for label in labels
    ]
    terms = (
        examples.select(
            "labels", F.explode(distinct_terms(F.col("text"))).alias("term")
        )
        .groupBy("term")
        .agg(F.array(*counts).alias("tallies"))
        .select("term", F.posexplode("tallies").alias("criterion", "tally"))
        .join(F.broadcast(totals), "criterion")
    )
    doc_freq, pos_freq, total, total_pos = map(
        F.col, ("tally.seen", "tally.seen_met", "all", "all_met")
    )
    split_log_lik = _log_likelihood(doc_freq, pos_freq) + _log_likelihood(
        total - doc_freq, total_pos - pos_freq
    )
    scored = terms.withColumn(
        "association", 2 * (split_log_lik - _log_likelihood(total, total_pos))
    )
    selected = (
        scored.filter(F.col("association") >= MIN_ASSOCIATION)
        .select("criterion", "term")
        .toArrow()
    )
    return [
        set(selected.filter(pc.field("criterion") == i)["term"].to_pylist())
        for i in range(num_criteria)
    ]


def _log_likelihood(total: Column, positives: Column) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / total)).otherwise(0.0)
        for n in (positives, total - positives)
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: _Classifiers,
    priors: Sequence[float],
    quota: int,
    confidence: float,
) -> dict[str, pa.Table]:
    """For each view, sample about ``quota`` pseudo-labels from each classifier of the other view.

    The sample is drawn from all high-confidence predictions and stratified to match the class priors.
    """
    predictions = [
        F.struct(
            F.lit(i).alias("criterion"),
            F.lit(OTHER_VIEW[view]).alias("pupil"),
            model.log_odds(F.col(view)).alias("log_odds"),
        )
        for (i, view), model in classifiers.items()
    ]
    prior = F.lit(list(priors))[F.col("criterion")]
    log_odds = F.col("log_odds")
    # Class imbalance makes even an uninformative view confident, so also apply the threshold with the prior removed.
    logits = F.array(log_odds, log_odds - F.log(prior / (1 - prior)))
    label = F.when(F.array_min(logits) >= _logit(confidence), 1).when(
        F.array_max(logits) <= -_logit(confidence), 0
    )
    confident = (
        unlabelled.select("*", F.inline(F.array(*predictions)))
        .withColumn("met", label)
        .dropna(subset="met")
    )
    strata = ["criterion", "pupil", "met"]
    target_count = quota * F.when(F.col("met") == 1, prior).otherwise(1 - prior)
    with_counts = confident.join(
        F.broadcast(confident.groupBy(*strata).count()), strata
    )
    sampled = with_counts.filter(F.col("draw") * F.col("count") < target_count)
    labels = F.array(
        *(F.when(F.col("criterion") == i, F.col("met")) for i in range(len(priors)))
    )
    pseudo_labels = sampled.groupBy("draw", *strata).agg(
        F.min(F.struct(*VIEWS)).alias("views")
    )
    table = pseudo_labels.select(
        "draw", *strata, labels.alias("labels"), "views.*"
    ).toArrow()
    return {
        view: _sort_table(table.filter(pc.field("pupil") == view), "draw", *strata)
        for view in VIEWS
    }


def _with_texts(pseudo_labels: pa.Table, unlabelled: DataFrame) -> DataFrame:
    """Join pseudo-labels to their documents and deduplicate by text. The round's quota bounds the broadcast."""
    labels_df = unlabelled.sparkSession.createDataFrame(
        pseudo_labels.select(["draw", "criterion", "labels"])
    )
    return _deduplicate_texts(
        unlabelled.join(F.broadcast(labels_df), "draw"), "draw", "criterion"
    )


def _sort_table(table: pa.Table, *columns: str) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in columns])


def _labelled_examples(
    tables: Sequence[pa.Table],
    criterion: int,
    view: str,
    shape: ViewShape,
    term_mask: np.ndarray | None,
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the feature matrix and labels of the rows that are labelled for ``criterion``."""
    table = pa.concat_tables(
        [part.select(["labels", view]) for part in tables], promote_options="permissive"
    )
    labels = pc.list_element(table["labels"], criterion)
    return (
        SparseMatrix(shape, table[view].filter(labels.is_valid()), term_mask),
        labels.drop_null().to_numpy(),
    )


def _positive_rate(examples: pa.Table, criterion: int) -> float:
    labels = pc.list_element(examples["labels"], criterion).drop_null().to_numpy()
    return float((labels.sum() + 1) / (len(labels) + 2))


def _logit(chance: float) -> float:
    return math.log(chance / (1 - chance))
