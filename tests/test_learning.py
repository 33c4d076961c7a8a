"""Tests that models avoid data leakage, persist correctly and detect injected patterns."""

import math
import random

import pytest
from pyspark.sql.functions import col, expr

from hearsay.functions.binary import digest
from hearsay.jobs import learning
from hearsay.operators import models, seasonality, sketches
from hearsay.runtime import write_table
from hearsay.sources.tables import FEED, UPLOAD_ATTEMPTS
from tests.support.guarantees import roc_area
from tests.support.tables import assert_rows_equal, frame, collect_tuples
from tests.support.wire import ts_at, channel_update

HOUR, DAY = 3_600, 86_400


def make_seasonal_feed(days: int) -> list[tuple]:
    """Generate feed rows with daily seasonality: roughly 20 to 100 per hour, about half of them duplicates."""
    rng, rows = random.Random(4), []
    for hour in range(days * 24):
        mean_volume = 60 - 40 * math.cos(hour / 24 * math.tau)
        for _ in range(int(rng.gauss(mean_volume, math.sqrt(mean_volume)))):
            offset = hour * HOUR + rng.randrange(HOUR)
            message = channel_update(rng.choice([0, len(rows)]), 0)
            rows.append(
                (
                    len(rows),
                    ts_at(offset),
                    ts_at(offset - rng.randrange(3)),
                    None,
                    message,
                )
            )
    return rows


def test_forecast_beats_mean_baseline_without_data_leakage(spark, tmp_path):
    rows = make_seasonal_feed(days=9)
    rows += [(-1, ts_at(DAY), None, None, None)] * 5_000
    feed_df = frame(spark, FEED.schema, rows)
    cutoff = ts_at(7 * DAY)

    forecast_df = learning.forecast_and_evaluate(
        feed_df, ts_at(0), cutoff, 48, str(tmp_path / "errors")
    )
    train_only_forecast_df = seasonality.forecast_volume(
        feed_df.where(col("arrival_ts") < cutoff), ts_at(0), cutoff, 48
    )

    [(hours, error, baseline_error)] = collect_tuples(
        spark.read.parquet(str(tmp_path / "errors"))
    )
    assert hours == 48 and error < 0.3 * baseline_error
    assert_rows_equal(
        forecast_df.drop("actual_messages"),
        collect_tuples(train_only_forecast_df.drop("actual_messages")),
    )


def test_detects_injected_anomalies_and_their_main_signals(spark):
    rows = []
    for seq, arrival_ts, sent_ts, headers, body in make_seasonal_feed(days=14):
        hour = int((arrival_ts - ts_at(0)).total_seconds()) // HOUR
        body = {
            60: b"\xff\xff",
            108: channel_update(0, 0),
            156: b"\x01\x01" + body,
        }.get(hour, body)
        if hour != 36:
            rows.append(
                (
                    seq,
                    arrival_ts,
                    ts_at(hour * HOUR - 900) if hour == 84 else sent_ts,
                    headers,
                    body,
                )
            )

    anomalies_df = seasonality.detect_anomalies(frame(spark, FEED.schema, rows)).where(
        "is_anomaly"
    )

    signals = dict(collect_tuples(anomalies_df.select("hour_start", "main_signal")))
    assert signals.pop(ts_at(156 * HOUR)) in (
        "node_announcement_share",
        "channel_update_share",
    )
    expected = {
        36: "volume",
        60: "reject_share",
        84: "median_lag_seconds",
        108: "repeat_share",
    }
    assert signals == {ts_at(hour * HOUR): signal for hour, signal in expected.items()}


def test_early_outlier_timestamp_does_not_affect_anomaly_scores(spark, data_root):
    feed_df = FEED.load(spark, data_root / "sf0.1")
    outlier_df = frame(
        spark, FEED.schema, [(-1, ts_at(-365 * DAY), None, None, channel_update(1, 1))]
    )
    scores_df, scores_with_outlier_df = (
        seasonality.detect_anomalies(df) for df in (feed_df, feed_df.union(outlier_df))
    )

    assert_rows_equal(
        scores_with_outlier_df.where(col("hour_start") >= ts_at(0)),
        collect_tuples(scores_df),
    )
    assert scores_with_outlier_df.count() == scores_df.count() + 365 * 24
    assert (
        2
        <= scores_df.where(
            "is_anomaly AND main_signal = 'volume' AND observed < expected"
        ).count()
        < 20
    )


def test_features_use_only_strictly_earlier_outcomes(spark):
    def build_features(latest_succeeded):
        outcomes = [(0, False), (1, latest_succeeded), (1, latest_succeeded)]
        rows = [
            (attempt_id, 1, ts_at(offset), "a.gsp", None, ok, str(ok))
            for attempt_id, (offset, ok) in enumerate(outcomes)
        ]
        features_df = models.build_attempt_features(
            frame(spark, UPLOAD_ATTEMPTS.schema, rows)
        )
        return dict(collect_tuples(features_df.select("attempt_id", "features")))

    failure_features = build_features(False)
    success_features = build_features(True)
    assert failure_features == success_features
    assert failure_features[0] != failure_features[1] == failure_features[2]


def test_saved_model_reproduces_trained_model_scores(spark, data_root, tmp_path):
    attempts_df = UPLOAD_ATTEMPTS.load(spark, data_root / "sf0.01")
    scored_df = learning.train_upload_model(
        attempts_df, ts_at(-27 * DAY), str(tmp_path)
    )

    rescored_df = learning.score_uploads(attempts_df, str(tmp_path))
    assert_rows_equal(
        rescored_df.join(scored_df, "attempt_id", "left_semi"),
        collect_tuples(scored_df),
    )
    auc = roc_area([row[1:] for row in collect_tuples(scored_df)])
    assert auc > 0.7
    assert spark.read.parquet(
        str(tmp_path / "quality")
    ).first().roc_area == pytest.approx(auc, abs=0.01)


def test_cluster_centres_use_original_feature_scale(spark):
    points_df = spark.range(200).selectExpr(
        "id % 2 * 1000 + id % 4 AS size", "0.1D AS constant"
    )
    clustering = models.fit_kmeans(
        points_df, {"size": "size", "constant": "constant"}, clusters=2
    )
    centres_df = clustering.centres.select("feature", "centre")
    assert_rows_equal(
        centres_df,
        [("size", 1.0), ("size", 1002.0), ("constant", 0.1), ("constant", 0.1)],
    )
    assert (
        clustering.members.select("cluster_id", expr("size > 500")).distinct().count()
        == 2
    )


def test_bloom_filter_is_compact_with_no_false_negatives(spark, tmp_path):
    num_stored = 100_000
    digests_df = spark.range(2 * num_stored).select(
        "id", digest(expr("string(id)")).alias("digest")
    )
    bloom_filter_df = write_table(
        sketches.build_bloom_filter(digests_df.where(col("id") < num_stored)),
        str(tmp_path / "filter"),
    )

    screened_df = sketches.screen(digests_df, bloom_filter_df)
    hit_counts = dict(
        collect_tuples(
            screened_df.where("maybe_seen").groupBy(col("id") < num_stored).count()
        )
    )
    assert hit_counts[True] == num_stored and hit_counts[False] < 0.005 * num_stored
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 3 * num_stored
    )
