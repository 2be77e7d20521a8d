"""Train a separate random forest for each site in a single job.

Splitting, rebalancing and fitting all use the site as a grouping key, so thousands of small sites are processed in a
few passes and a very large site is distributed across many tasks. Each model depends only on its own site's rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.models.forest import RandomForest, fit_random_forest
from rotorwatch.operators.prepare import label_counts, usable_rows
from rotorwatch.operators.sites import with_site
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.operators.split import held_out, stratified_split, train_rows
from rotorwatch.plans import exports
from rotorwatch.plans.dataset import sample_balanced_examples, load_examples
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.workspace import materialize

# Minimum number of usable readings per label that a site needs to be both split and rebalanced.
MIN_CLASS_ROWS = 10

_SITE = ["site_name"]


@dataclass(frozen=True)
class SiteRuns:
    """Per-site training results.

    ``readings`` contains every usable reading, marked 'train', 'test' or 'skipped', with ``prob_rf`` on the test rows.
    """

    forests: RandomForest
    readings: DataFrame
    skipped_sites: DataFrame


def train_site_forests(
    spark: SparkSession,
    data: DataFrame | str,
    turbines: DataFrame,
    out_dir: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    min_class_rows: int = MIN_CLASS_ROWS,
) -> SiteRuns:
    """Train and score one forest per site, and list sites with too few rows in ``skipped_sites``."""
    _, examples = load_examples(spark, data, options)
    site_examples = materialize(with_site(usable_rows(examples), turbines))
    below_min_rows = F.least("negatives", "positives") < min_class_rows
    site_counts = materialize(
        label_counts(site_examples, _SITE).withColumn("skipped", below_min_rows)
    )
    skipped_sites = site_counts.filter("skipped").drop("skipped")
    exports.write_tables({"skipped_sites": skipped_sites}, out_dir, "sites")

    flagged_df = skew_aware_join(
        site_examples, site_counts.select(*_SITE, "skipped"), _SITE, "inner"
    )
    split_df = stratified_split(
        flagged_df.filter("NOT skipped"), options.test_size, options.seed, by=_SITE
    )
    balanced_df = sample_balanced_examples(train_rows(split_df), options, _SITE)
    forests = fit_random_forest(
        balanced_df, options.forest_trees, options.seed, _SITE, options.max_fit_rows
    )
    unscored_df = train_rows(split_df).unionByName(
        flagged_df.filter("skipped").withColumn("split", F.lit("skipped"))
    )
    readings = forests.score(held_out(split_df)).unionByName(
        unscored_df, allowMissingColumns=True
    )
    return SiteRuns(forests, readings.drop("features", "skipped"), skipped_sites)
