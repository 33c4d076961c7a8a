"""Model training jobs. Each returns its results and saves the fitted model or its evaluation metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearsay.functions.clock import as_utc
from hearsay.operators import models, seasonality
from hearsay.operators.channels import profile_channel_updates
from hearsay.operators.messages import normalise
from hearsay.runtime import checkpoint, write_table


def forecast_and_evaluate(
    feed: DataFrame,
    start: datetime,
    cutoff: datetime,
    horizon_hours: int,
    report_path: str,
) -> DataFrame:
    """Forecast hourly volume from `cutoff` onwards, and write the forecast and baseline errors to `report_path`."""
    forecast = checkpoint(
        seasonality.forecast_volume(feed, start, cutoff, horizon_hours)
    )
    write_table(seasonality.evaluate_forecast(forecast), report_path)
    return forecast


def train_upload_model(attempts: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on the attempts before `cutoff` and return predictions for the remaining holdout set.

    The model is saved to `model/` and its holdout evaluation metrics to `quality/`.
    """
    features = checkpoint(models.build_attempt_features(attempts))
    is_train = col("attempt_ts") < as_utc(cutoff)
    model = models.train_failure_model(features.where(is_train))
    if model:
        model.save(f"{folder}/model")
    predictions = models.score_attempts(features.where(~is_train), model)
    write_table(models.evaluate_predictions(predictions), f"{folder}/quality")
    return predictions


def score_uploads(attempts: DataFrame, folder: str) -> DataFrame:
    """Score attempts with the model that `train_upload_model` saved in `folder`."""
    return models.score_attempts(
        models.build_attempt_features(attempts),
        LogisticRegressionModel.load(f"{folder}/model"),
    )


def cluster_directions(
    feed: DataFrame, centres_path: str, clusters: int = 4
) -> DataFrame:
    """Cluster channel directions by update profile, and write the cluster centres with their scaling parameters."""
    clustering = models.fit_kmeans(
        profile_channel_updates(normalise(feed)),
        models.UPDATE_PROFILE_FEATURES,
        clusters,
    )
    write_table(clustering.centres.coalesce(1), centres_path)
    return clustering.members
