"""Spark ML models for upload failure prediction and channel clustering, with features built in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, when

from hearsay.functions.clock import utc_hour
from hearsay.functions.columns import sql
from hearsay.operators.skew import OrderedGroups, running_sum
from hearsay.runtime import checkpoint_and_count

# Knots, in log2 bytes, of the linear spline that models the effect of file size on upload failure.
SIZE_KNOTS = (10, 17, 20, 24)

# Features for clustering channel directions, derived from the columns of `profile_channel_updates`.
UPDATE_PROFILE_FEATURES = {
    "log_updates": "ln(updates)",
    "disabled_share": "disabled_share",
    "log_fee_levels": "ln(fee_levels)",
    "mean_log_fee": "mean_log_fee",
}
# A standard deviation this small is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def build_attempt_features(attempts: DataFrame) -> DataFrame:
    """Return each upload attempt with its `failed` label and point-in-time `features`.

    Every attempt appears twice in its file's timeline: as a feature row, and as an outcome row that
    sorts after all feature rows with the same timestamp. The running totals on a feature row therefore
    include only strictly earlier attempts, which prevents label leakage.
    """
    timeline = attempts.selectExpr(
        "attempt_id",
        "attempt_ts",
        "file_name",
        "size_bytes",
        "NOT succeeded AS failed",
        "unix_micros(attempt_ts) AS micros",
        "explode(array(false, true)) AS is_outcome",
    )
    running_totals = OrderedGroups.of(
        timeline, ["file_name"], ["micros", "is_outcome", "attempt_id"]
    ).scan(
        failures=running_sum(F.expr("int(is_outcome AND failed)")),
        successes=running_sum(F.expr("int(is_outcome AND NOT failed)")),
    )
    feature_exprs = [
        "size_bytes IS NULL",
        *(f"greatest(log2(1D + size_bytes) - {knot}, 0)" for knot in SIZE_KNOTS),
        "failures > 0",
        "ln(1 + failures)",
        "successes > 0",
        *(f"hour_of_day = {hour}" for hour in range(24)),
    ]
    feature_array = array(*(F.expr(f"double({expr})") for expr in feature_exprs))
    return (
        running_totals.rows.where("NOT is_outcome")
        .withColumn("hour_of_day", utc_hour("attempt_ts"))
        .select("attempt_id", "attempt_ts", "failed", feature_array.alias("features"))
    )


def train_failure_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on `build_attempt_features` output. Return None unless both classes are present."""
    if examples.select("failed").distinct().count() < 2:
        return None
    estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    return estimator.fit(
        examples.select(
            array_to_vector("features").alias("features"), *sql(label="double(failed)")
        )
    )


def score_attempts(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return `attempt_id`, `failed` and the predicted `failure_probability`, which is 0.5 if `model` is None."""
    intercept, weights = (model.intercept, model.coefficients) if model else (0, [])
    logit_expr = " + ".join(
        [
            f"{intercept}D",
            *(f"{weight}D * features[{i}]" for i, weight in enumerate(weights)),
        ]
    )
    return examples.select(
        "attempt_id",
        "failed",
        *sql(failure_probability=f"1 / (1 + exp(-({logit_expr})))"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC and Brier score of the scored attempts."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability")
    auc = evaluator.evaluate(predictions.withColumn("label", F.expr("double(failed)")))
    return predictions.agg(
        *sql(
            attempts="count(*)",
            failures="count_if(failed)",
            brier_score="avg(pow(failure_probability - int(failed), 2))",
        )
    ).withColumn("roc_area", when(F.expr("failures BETWEEN 1 AND attempts - 1"), auc))


@dataclass(frozen=True)
class ClusteringResult:
    """Input rows with their `cluster_id`, plus the centroid value and scaling statistics per cluster and feature."""

    members: DataFrame
    centres: DataFrame


def fit_kmeans(
    df: DataFrame,
    features: Mapping[str, str],
    clusters: int,
    min_explained_variance: float = 0.55,
    max_runs: int = 8,
) -> ClusteringResult:
    """Fit k-means on `features`, SQL expressions that are each standardised to mean 0 and variance 1.

    k-means can converge to a poor local optimum, so it runs with up to `max_runs` seeds, stopping once the
    explained variance ratio reaches `min_explained_variance`. The lowest-cost model is kept.
    """
    spark = df.sparkSession
    centre_schema = "cluster_id int, feature string, scaled_centre double, centre double, mean double, spread double"
    df, row_count = checkpoint_and_count(df)
    if not row_count:
        return ClusteringResult(
            df.withColumn("cluster_id", lit(0)),
            spark.createDataFrame([], centre_schema),
        )

    stat_exprs = {
        name: f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS spread)"
        for name, expr in features.items()
    }
    [stats] = df.agg(*sql(**stat_exprs)).collect()
    non_constant_features = [
        name for name in features if stats[name].spread > _MIN_STDDEV
    ]
    scaled_cols = [
        (
            (F.expr(expr) - stats[name].mean) / stats[name].spread
            if name in non_constant_features
            else lit(0.0)
        )
        for name, expr in features.items()
    ]
    points = df.withColumn("features", array_to_vector(array(*scaled_cols)))
    runs = []
    for seed in range(max_runs):
        model = KMeans(k=clusters, seed=seed, tol=1e-2, predictionCol="cluster_id").fit(
            points
        )
        runs.append((model.summary.trainingCost, seed, model))
        if runs[-1][0] <= (1 - min_explained_variance) * row_count * len(
            non_constant_features
        ):
            break
    _, _, best_model = min(runs)
    centres = [
        (
            cluster_id,
            name,
            value,
            stats[name].mean + value * stats[name].spread,
            *stats[name],
        )
        for cluster_id, centre in enumerate(best_model.clusterCenters())
        for name, value in zip(features, centre.tolist())
    ]
    return ClusteringResult(
        best_model.transform(points).drop("features"),
        spark.createDataFrame(centres, centre_schema),
    )
