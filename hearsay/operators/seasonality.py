"""Volume forecasting and anomaly detection based on the feed's daily and weekly seasonality.

The feed is first aggregated to one row per hour. The model is fitted on those rows, whose count
depends on the date range rather than the data volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, weekday, when

from hearsay.functions.clock import (
    SECONDS_PER_HOUR,
    as_utc,
    hour_start,
    seconds_between,
    utc_date,
    utc_hour,
)
from hearsay.functions.columns import sql
from hearsay.functions.messages import (
    INVALID,
    TYPE_CODES,
    WRAPPED_UNKNOWN,
    message_type,
)
from hearsay.operators.dedup import classify_deliveries, deduplicate_messages
from hearsay.runtime import checkpoint

# Pseudo-count, in messages, that shrinks each weekday factor towards 1 so it stays stable on sparse data.
WEEKDAY_PRIOR = 50
# A signal's spread is estimated from its 90th percentile absolute deviation, which is 1.645
# standard deviations for a normal distribution. The median would be 0 for a rare, bursty signal.
INTERVAL_COVERAGE = 0.9
INTERVAL_Z_SCORE = 1.645
# Gaps of at least this many hours are excluded from training, as is an isolated hour between two such gaps.
LONG_SILENCE_HOURS = 24


def _with_expected_volume(hourly_counts: DataFrame, is_training: Column) -> DataFrame:
    """Add `expected`: the typical `messages` count for the hour of day, multiplied by a weekday factor.

    Only hours matching `is_training` are used for fitting. They are clipped to a band around the median
    for their hour of day, so an outage and its backlog don't distort the seasonal profile.
    """
    by_hour = "OVER (PARTITION BY hour_of_day)"
    by_weekday = "OVER (PARTITION BY weekday)"
    column_exprs = {
        "typical": f"median(observed) {by_hour}",
        "band": "typical / 2 + 3 * sqrt(typical + 1)",
        "clipped": "if(observed IS NULL, NULL, least(greatest(observed, typical - band), typical + band))",
        "level": f"coalesce(avg(clipped) {by_hour}, 0)",
        "expected": f"""level * (coalesce(sum(clipped) {by_weekday}, 0) + {WEEKDAY_PRIOR})
                        / (sum(if(clipped IS NULL, 0, level)) {by_weekday} + {WEEKDAY_PRIOR})""",
    }
    df = hourly_counts.withColumns(
        {
            "observed": when(is_training, col("messages")),
            "hour_of_day": utc_hour("hour_start"),
            "weekday": weekday(utc_date("hour_start")),
        }
    )
    for name, expression in column_exprs.items():
        df = df.withColumn(name, expr(expression))
    return df.select(*hourly_counts.columns, "expected")


def forecast_volume(
    feed: DataFrame, start: datetime, cutoff: datetime, horizon_hours: int
) -> DataFrame:
    """Fit on the hours in [`start`, `cutoff`) and forecast the following `horizon_hours`.

    Each hour has `actual_messages`, `forecast_messages` and `baseline_messages` (the training mean).
    """
    start_epoch, cutoff_epoch = (
        int(as_utc(dt).timestamp()) // SECONDS_PER_HOUR * SECONDS_PER_HOUR
        for dt in (start, cutoff)
    )
    end_epoch = cutoff_epoch + horizon_hours * SECONDS_PER_HOUR
    hourly_counts = (
        feed.where(
            f"arrival_ts >= timestamp_seconds({start_epoch}) AND arrival_ts < timestamp_seconds({end_epoch})"
        )
        .groupBy(hour_start("arrival_ts").alias("hour_start"))
        .agg(*sql(messages="count(*)"))
    )
    calendar = feed.sparkSession.range(
        start_epoch, end_epoch, SECONDS_PER_HOUR
    ).selectExpr("timestamp_seconds(id) AS hour_start")
    is_training = expr(f"hour_start < timestamp_seconds({cutoff_epoch})")
    return (
        _with_expected_volume(
            calendar.join(hourly_counts, "hour_start", "left").fillna(0), is_training
        )
        .withColumn("past_messages", when(is_training, col("messages")))
        .selectExpr(
            "hour_start",
            "messages AS actual_messages",
            "expected AS forecast_messages",
            "avg(past_messages) OVER () AS baseline_messages",
        )
        .where(~is_training)
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the baseline."""
    return forecast.agg(
        *sql(
            hours="count(*)",
            forecast_error="avg(abs(forecast_messages - actual_messages))",
            baseline_error="avg(abs(baseline_messages - actual_messages))",
        )
    )


def _fill_missing_hours(observed_hours: DataFrame) -> DataFrame:
    """Return every hour from the first to the last observed, with `is_active` marking periods of sustained traffic.

    Gaps are filled in one-week chunks, so an outlier timestamp cannot produce a huge array.
    """
    hours_per_week = 7 * 24
    window_clause = "OVER (ORDER BY hour)"
    gaps = observed_hours.selectExpr(
        f"unix_seconds(hour_start) div {SECONDS_PER_HOUR} AS hour"
    ).selectExpr(
        "hour",
        f"hour - lag(hour) {window_clause} AS since",
        f"lead(hour) {window_clause} - hour AS until",
    )
    return (
        gaps.withColumn(
            "week",
            expr(f"explode(sequence(0L, coalesce(until, 1) - 1, {hours_per_week}L))"),
        )
        .withColumn(
            "offset",
            expr(
                f"explode(sequence(week, least(week + {hours_per_week}, coalesce(until, 1)) - 1))"
            ),
        )
        .selectExpr(
            f"timestamp_seconds((hour + offset) * {SECONDS_PER_HOUR}) AS hour_start",
            f"(if(offset = 0, least(since, until), until) <= {LONG_SILENCE_HOURS}) IS TRUE AS is_active",
        )
    )


def _compute_hourly_stats(feed: DataFrame) -> DataFrame:
    """Return counts by message type and the median lag for every hour from the first arrival to the last."""
    deliveries = classify_deliveries(feed)
    type_count_exprs = {
        type_name: f"count_if(message_type = '{type_name}')"
        for type_name in (*TYPE_CODES, WRAPPED_UNKNOWN, INVALID)
    }
    delivery_stats = (
        deliveries.withColumn("message_type", message_type("payload"))
        .withColumn("lag", seconds_between("sent_ts", "arrival_ts"))
        .groupBy(hour_start("arrival_ts").alias("hour_start"))
        .agg(
            *sql(
                messages="count(*)",
                **type_count_exprs,
                lags="count(lag)",
                median_lag="percentile_approx(lag, 0.5, 1000)",
            )
        )
    )
    unique_counts = (
        deduplicate_messages(deliveries.where("is_valid"), ["digest"])
        .groupBy(hour_start("arrival_ts").alias("hour_start"))
        .agg(*sql(firsts="count(*)"))
    )
    observed_hours = checkpoint(
        delivery_stats.join(unique_counts, "hour_start", "left")
    )
    return (
        _fill_missing_hours(observed_hours)
        .join(observed_hours, "hour_start", "left")
        .fillna(0)
    )


def detect_anomalies(feed: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each hour by how far its volume, type mix, duplicate rate, reject rate or lag deviates from expected.

    Each signal gets a variance-stabilising transform (square root for counts, arcsine for proportions,
    asinh for lag), so random noise gives a deviation of about 1 at any volume, and is then divided by
    a robust estimate of its spread. An hour's `anomaly_score` is its largest scaled deviation, and
    `main_signal`, `observed` and `expected` describe that signal. Expected values are fitted on active
    periods only, so an isolated row far outside them does not affect any other hour's score.
    """
    ratios = {
        f"{type_name}_share": (type_name, f"messages - {INVALID}")
        for type_name in (*TYPE_CODES, WRAPPED_UNKNOWN)
    }
    ratios["repeat_share"] = (f"messages - {INVALID} - firsts", f"messages - {INVALID}")
    ratios["reject_share"] = (INVALID, "messages")
    signals = [
        "'volume', double(messages), 1L",
        "'median_lag_seconds', median_lag, lags",
        *(
            f"'{name}', try_divide({numerator}, {denominator}), {denominator}"
            for name, (numerator, denominator) in ratios.items()
        ),
    ]
    active_median = "median(if(is_active, observed, NULL)) OVER (PARTITION BY signal)"
    deviation_percentile = f"percentile(if(is_active, deviation, NULL), {INTERVAL_COVERAGE}) OVER (PARTITION BY signal)"
    deviation = """CASE signal WHEN 'volume' THEN 2 * (sqrt(observed) - sqrt(expected))
                               WHEN 'median_lag_seconds' THEN asinh(observed) - asinh(expected)
                               ELSE 2 * sqrt(support) * (asin(sqrt(observed)) - asin(sqrt(expected))) END"""
    return (
        _with_expected_volume(_compute_hourly_stats(feed), col("is_active"))
        .selectExpr(
            "*",
            f"stack({len(signals)}, {', '.join(signals)}) AS (signal, observed, support)",
        )
        .where("support > 0")
        .withColumn(
            "expected",
            expr(
                f"if(signal = 'volume', expected, coalesce({active_median}, observed))"
            ),
        )
        .withColumn("deviation", F.abs(expr(deviation)))
        .withColumn("spread", expr(f"{deviation_percentile} / {INTERVAL_Z_SCORE}"))
        .withColumn("score", expr("deviation / greatest(1, spread)"))
        .groupBy("hour_start", "messages")
        .agg(
            *sql(
                worst="max(struct(score AS anomaly_score, signal AS main_signal, observed, expected))"
            )
        )
        .selectExpr(
            "hour_start",
            "messages",
            "worst.*",
            f"worst.anomaly_score > {threshold} AS is_anomaly",
        )
    )
