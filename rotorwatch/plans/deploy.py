"""Save fitted models with their thresholds, and score new readings using only the saved artifacts."""

import json
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import flag
from rotorwatch.models.boosting import load_boosted_trees
from rotorwatch.models.forest import RandomForest
from rotorwatch.models.isolation import IsolationForest
from rotorwatch.models.one_class import OneClassSVM
from rotorwatch.models.scaling import Standardizer
from rotorwatch.names import CLASSIFIERS
from rotorwatch.operators.alerts import with_triggers
from rotorwatch.operators.prepare import to_examples, with_features
from rotorwatch.operators.thresholds import Cutoff
from rotorwatch.operators.uploads import readable_uploads, typed_records
from rotorwatch.parallel import run_concurrently
from rotorwatch.plans.anomaly import Detectors
from rotorwatch.plans.dataset import Dataset
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.plans.supervised import Classifiers, SupervisedRun
from rotorwatch.sources import filesystem
from rotorwatch.sources.files import write_table
from rotorwatch.sources.tables import read_parquet
from rotorwatch.workspace import materialize

_MANIFEST, _COMPLETE = "models.json", "_SUCCESS"
_LOADERS = {
    "forest": RandomForest.load,
    "boosted": load_boosted_trees,
    "isolation": IsolationForest.load,
    "one_class": OneClassSVM.load,
    "scales": Standardizer.load,
}


@dataclass(frozen=True)
class Deployment:
    """The artifacts needed for scoring: ordered feature names, fitted models and classifier cutoffs."""

    sensors: list[str]
    cutoffs: dict[str, Cutoff]
    classifiers: Classifiers
    detectors: Detectors | None = None

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        data: DataFrame | str,
        options: TrainingOptions = DEFAULT_OPTIONS,
        detectors: bool = True,
    ) -> "Deployment":
        dataset = Dataset.prepare(spark, data, options)
        fit_funcs = (
            [SupervisedRun.fit, Detectors.fit_to_train_rows]
            if detectors
            else [SupervisedRun.fit]
        )
        return cls.of(
            *run_concurrently(spark, [partial(fit, dataset) for fit in fit_funcs])
        )

    @classmethod
    def of(cls, run: SupervisedRun, detectors: Detectors | None = None) -> "Deployment":
        return cls(run.dataset.sensors, run.cutoffs, run.classifiers, detectors)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return bool(_complete_versions(spark, model_dir))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save a new version under ``model_dir``. The previous version stays active until the write completes."""
        version_dir = f"{model_dir}/version-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        components = vars(self.classifiers) | (
            vars(self.detectors) if self.detectors else {}
        )
        models = {name: model for name, model in components.items() if model}
        run_concurrently(
            spark,
            [
                partial(model.save, f"{version_dir}/{name}")
                for name, model in models.items()
            ],
        )
        cutoffs = {model: cutoff._asdict() for model, cutoff in self.cutoffs.items()}
        manifest = {
            "models": list(models),
            "features": self.sensors,
            "cutoffs": cutoffs,
        }
        filesystem.write_text(
            spark, f"{version_dir}/{_MANIFEST}", json.dumps(manifest, indent=2)
        )
        filesystem.write_text(spark, f"{version_dir}/{_COMPLETE}", "")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Deployment":
        """Load the latest complete version in ``model_dir``."""
        versions = _complete_versions(spark, model_dir)
        if not versions:
            raise FileNotFoundError(f"No saved models at {model_dir}")
        manifest = json.loads(
            filesystem.read_text(spark, f"{versions[-1]}/{_MANIFEST}")
        )
        load_jobs = [
            partial(_LOADERS[name], spark, f"{versions[-1]}/{name}")
            for name in manifest["models"]
        ]
        forest, boosted, *detector_components = run_concurrently(spark, load_jobs)
        detectors = Detectors(*detector_components) if detector_components else None
        cutoffs = {
            model: Cutoff(**cutoff) for model, cutoff in manifest["cutoffs"].items()
        }
        return cls(
            manifest["features"], cutoffs, Classifiers(forest, boosted), detectors
        )

    def score_readings(self, readings: DataFrame) -> DataFrame:
        """Score every reading with all models. Scores are null where ``usable`` is 0."""
        scored = self.classifiers.score(
            _with_usable(to_examples(readings, self.sensors))
        )
        return (self.detectors.score(scored) if self.detectors else scored).drop(
            "features", "bad_sensors"
        )

    def score_uploads(self, uploads: DataFrame) -> DataFrame:
        """Return every record of the readable uploads, labelled or not, with classifier scores and alert triggers."""
        key_cols = ["upload_id", "record_no"]
        parsed_records = typed_records(readable_uploads(uploads), self.sensors)
        records = with_features(parsed_records, self.sensors).select(
            *key_cols, "true_label", "features"
        )
        return with_triggers(
            self.classifiers.score(_with_usable(materialize(records)), key_cols),
            self.cutoffs,
        ).select(
            *key_cols,
            "true_label",
            "usable",
            *(model.score_column for model in CLASSIFIERS),
            *(model.threshold_column for model in CLASSIFIERS),
            "triggered_by",
        )


def _complete_versions(spark: SparkSession, model_dir: str) -> list[str]:
    return [
        marker.rpartition("/")[0]
        for marker in filesystem.glob_paths(spark, model_dir, f"version-*/{_COMPLETE}")
    ]


def _with_usable(examples: DataFrame) -> DataFrame:
    return examples.withColumn("usable", flag(F.col("features").isNotNull()))


def score_with_saved_models(
    spark: SparkSession, model_dir: str, uploads: DataFrame, out_dir: str
) -> DataFrame:
    """Load the models in ``model_dir``, score the uploads, and write and return ``scored_records``."""
    scored = Deployment.load(spark, model_dir).score_uploads(uploads)
    return read_parquet(
        spark, write_table(scored, out_dir, "scored_records", "parquet")
    )
