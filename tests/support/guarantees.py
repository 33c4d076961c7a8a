"""Invariant checks for approximate or nondeterministic plans, validated against exact reference results.

`INVARIANT_CHECKS` maps each plan name to a check that takes the plan's output rows and the directory of tables.
"""

import base64
import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from statistics import fmean, median

import numpy as np
import pytest

from hearsay.sources import tables
from tests.support import brute_force as exact
from tests.support.tables import read_rows
from tests.support.wire import START_TIME, make_archive

INVARIANT_CHECKS = {}
HOUR = timedelta(hours=1)


def guarantee(check):
    INVARIANT_CHECKS[check.__name__] = check
    return check


def _index_by_key(rows: list[tuple]) -> dict:
    rows_by_key = {key: rest for key, *rest in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _group_deliveries(tables_dir) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for row in exact.read_valid_rows(tables_dir):
        grouped[exact.sha(row["payload"])].append(row)
    return grouped


def _count_hourly_messages(tables_dir) -> Counter:
    feed = read_rows(tables_dir, tables.FEED)
    return Counter(
        row["arrival_ts"].replace(minute=0, second=0, microsecond=0) for row in feed
    )


def _load_network_adjacency(tables_dir) -> dict:
    return exact.build_adjacency(
        parsed[1:]
        for parsed in map(exact.announcement_of, exact.read_stored_ids(tables_dir))
        if parsed
    )


@guarantee
def stream_dedup(rows, tables_dir):
    deliveries = _group_deliveries(tables_dir)
    assert _index_by_key(rows).keys() == deliveries.keys()
    for key, type_name, size, seq in rows:
        payload = deliveries[key][0]["payload"]
        assert (type_name, size) == (exact.get_message_type(payload), len(payload))
        assert seq in {row["seq"] for row in deliveries[key]}


@guarantee
def stream_dedup_bounded(rows, tables_dir):
    retention = 72 * HOUR
    deliveries = _group_deliveries(tables_dir)
    forwarded = _index_by_key(rows)
    max_arrival_ts = datetime.min.replace(tzinfo=timezone.utc)
    for row in exact.read_valid_rows(tables_dir):
        max_arrival_ts = max(max_arrival_ts, row["arrival_ts"])
        assert (
            exact.sha(row["payload"]) in forwarded
            or max_arrival_ts - row["arrival_ts"] >= retention
        )
    for key, type_name, forward_count, min_gap in rows:
        arrivals = [row["arrival_ts"] for row in deliveries[key]]
        assert type_name == exact.get_message_type(deliveries[key][0]["payload"])
        assert 1 <= forward_count <= 1 + (max(arrivals) - min(arrivals)) // retention
        assert (
            min_gap is None
            if forward_count == 1
            else min_gap >= retention.total_seconds()
        )


@guarantee
def stream_replay_archives(rows, tables_dir):
    stored = exact.read_stored_ids(tables_dir)
    imported = (
        exact.find_occurrences(exact.archives(tables_dir), exact.payload_of).keys()
        - stored.keys()
    )
    existing_rows = sorted(row for row in rows if not row[2])
    new_rows = sorted(row for row in rows if row[2])
    assert existing_rows == sorted(
        (exact.sha(payload), len(payload), False, message_id)
        for payload, message_id in stored.items()
    )
    assert [row[:2] for row in new_rows] == sorted(
        (exact.sha(payload), len(payload)) for payload in imported
    )
    first_id = max(stored.values(), default=0) + 1
    assert sorted(row[3] for row in new_rows) == list(
        range(first_id, first_id + len(new_rows))
    )


@guarantee
def drain_upload_backlog(rows, tables_dir):
    paths = {row["file_path"] for row in read_rows(tables_dir, tables.ARCHIVE_FILES)}
    pending = exact.read_pending_files(tables_dir)
    blocked = [
        path for path in pending if path.endswith(".gsp") and f"{path}.bz2" in paths
    ]
    compressed = [
        f"{path.removesuffix('.bz2')}.bz2" for path in pending if path not in blocked
    ]
    expected = []
    for run, (uploaded, failed) in enumerate(
        [([], pending), (compressed, blocked), ([], blocked)], 1
    ):
        status = (
            f"Processed {len(uploaded)} files, {len(failed)} failed" if failed else None
        )
        for succeeded, attempted in ((True, uploaded), (False, failed)):
            expected += [
                (run, path.removeprefix("daily/"), succeeded, status)
                for path in attempted
            ]
    assert sorted(
        (run, name, succeeded, status) for run, name, _, succeeded, _, status in rows
    ) == sorted(expected)
    assert len({row[2] for row in rows}) == len(rows)
    assert all(
        error is not None and succeeded == (error == "")
        for *_, succeeded, error, _ in rows
    )


@guarantee
def finish_stranded_archives(rows, tables_dir):
    is_link = {
        row["file_path"]: row["is_link"]
        for row in read_rows(tables_dir, tables.ARCHIVE_FILES)
    }
    existing_paths = {
        *is_link,
        *(row["object_name"] for row in read_rows(tables_dir, tables.BUCKET_OBJECTS)),
    }
    orphaned = {
        archive.path: archive
        for archive in exact.archives(tables_dir)
        if re.fullmatch(r"temp/frames-[^/]*\.gsp", archive.path)
        and not is_link[archive.path]
    }
    assert _index_by_key(rows).keys() == orphaned.keys()
    assert max(Counter(row[-1] for row in rows if row[-1]).values(), default=1) == 1
    for path, status, record_count, finalized, *size_and_hash, renamed, target in rows:
        archive, default_target = orphaned[path], "daily/" + path.removeprefix("temp/")
        assert (status, record_count, finalized) == (
            archive.verdict,
            len(archive.records),
            bool(archive.records),
        )
        if not finalized:
            assert [*size_and_hash, renamed, target] == [None] * 4
            continue
        assert size_and_hash == [
            len(make_archive(archive.records)),
            exact.sha(make_archive(archive.records)),
        ]
        assert (
            renamed
            == bool({default_target, f"{default_target}.bz2"} & existing_paths)
            == (target != default_target)
        )
        assert (
            re.fullmatch(r"daily/frames-[^/]*\.gsp", target)
            and not {target, f"{target}.bz2"} & existing_paths
        )
        assert exact.name_time(target) == archive.time


@guarantee
def scan_bucket_inventory(rows, tables_dir):
    content_by_path = {
        row["file_path"]: row["file_content"]
        for row in read_rows(tables_dir, tables.ARCHIVE_FILES)
    }
    assert sorted(row[:4] for row in rows) == sorted(
        (
            path,
            path.rpartition("/")[2],
            len(content),
            base64.b64encode(hashlib.md5(content).digest()).decode(),
        )
        for path, content in content_by_path.items()
        if content is not None and path.startswith("daily/")
    )
    assert all(updated for *_, updated in rows)


@guarantee
def node_pagerank(rows, tables_dir):
    adjacency = _load_network_adjacency(tables_dir)
    scores = exact.exact_pagerank(adjacency)
    assert _index_by_key(rows) == {
        node: [len(adjacency[node]), pytest.approx(scores[node], rel=1e-3)]
        for node in adjacency
    }


@guarantee
def approx_node_betweenness(rows, tables_dir):
    adjacency = _load_network_adjacency(tables_dir)
    scores = exact.exact_betweenness(adjacency)
    assert _index_by_key(rows) == {
        node: [len(adjacency[node]), pytest.approx(scores[node], abs=0.05)]
        for node in adjacency
    }
    assert all(0 <= score <= (degree > 1) for _, degree, score in rows)


@guarantee
def approx_distinct_payloads(rows, tables_dir):
    payloads_by_day = defaultdict(list)
    for row in exact.read_valid_rows(tables_dir):
        payloads_by_day[row["arrival_ts"].date()].append(row["payload"])
    assert _index_by_key(rows).keys() == payloads_by_day.keys()
    for day, delivery_count, *estimates in rows:
        assert delivery_count == len(payloads_by_day[day])
        for estimate, window_days in zip(estimates, (1, 7, math.inf), strict=True):
            distinct = set().union(
                *(
                    payloads_by_day[other]
                    for other in payloads_by_day
                    if 0 <= (day - other).days < window_days
                )
            )
            assert estimate == pytest.approx(len(distinct), rel=0.05, abs=2)


@guarantee
def approx_delivery_lag(rows, tables_dir):
    lags_by_day = defaultdict(list)
    for row in read_rows(tables_dir, tables.FEED):
        lags_by_day[row["arrival_ts"].date()].append(
            row["sent_ts"] and (row["arrival_ts"] - row["sent_ts"]).total_seconds()
        )
    assert _index_by_key(rows).keys() == lags_by_day.keys()
    for day, measured_count, unmeasured_count, *estimates in rows:
        lags = sorted(lag for lag in lags_by_day[day] if lag is not None)
        assert (measured_count, unmeasured_count) == (
            len(lags),
            len(lags_by_day[day]) - len(lags),
        )
        if not lags:
            assert estimates == [None] * 3
            continue
        rank_tolerance = 0.005 * len(lags) + 1
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert estimate in lags
            assert (
                bisect_left(lags, estimate) + 1 - rank_tolerance
                <= quantile * len(lags)
                <= bisect_right(lags, estimate) + rank_tolerance
            )


@guarantee
def approx_heavy_payloads(rows, tables_dir):
    deliveries = _group_deliveries(tables_dir)
    total = sum(map(len, deliveries.values()))
    assert {
        key for key, group in deliveries.items() if len(group) >= 0.005 * total
    } <= _index_by_key(rows).keys()
    for key, type_name, size, estimate in rows:
        payload = deliveries[key][0]["payload"]
        assert (type_name, size) == (exact.get_message_type(payload), len(payload))
        assert len(deliveries[key]) >= 0.004 * total
        assert abs(estimate - len(deliveries[key])) <= 0.001 * total


@guarantee
def approx_seen_filter(rows, tables_dir):
    stored_hashes = set(map(exact.sha, exact.read_stored_ids(tables_dir)))
    first_deliveries = [
        (key, group[0]["seq"]) for key, group in _group_deliveries(tables_dir).items()
    ]
    assert sorted(row[:2] for row in rows) == sorted(first_deliveries)
    assert all(maybe_seen for key, _, maybe_seen in rows if key in stored_hashes)
    false_positive_flags = [
        maybe_seen for key, _, maybe_seen in rows if key not in stored_hashes
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


@guarantee
def forecast_hourly_volume(rows, tables_dir):
    volume = _count_hourly_messages(tables_dir)
    hours = [START_TIME + i * HOUR for i in range(21 * 24)]
    assert sorted(row[:2] for row in rows) == [
        (hour, volume[hour]) for hour in hours[-72:]
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    train_mean = fmean(volume[hour] for hour in hours[:-72])
    mae = fmean(abs(actual - forecast) for _, actual, forecast in rows)
    baseline_mae = fmean(abs(actual - train_mean) for _, actual, _ in rows)
    if train_mean >= 10:
        assert mae < baseline_mae * (0.7 if train_mean >= 100 else 1)


def roc_area(predictions: list[tuple[bool, float]]) -> float:
    failure_scores, success_scores = (
        [score for failed, score in sorted(predictions) if failed is label]
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(success_scores, score) + bisect_right(success_scores, score)
            for score in failure_scores
        )
        / 2
    )
    return u_statistic / (len(failure_scores) * len(success_scores))


@guarantee
def predict_upload_failure(rows, tables_dir):
    attempts = read_rows(tables_dir, tables.UPLOAD_ATTEMPTS)
    split_ts = datetime(2024, 12, 10, tzinfo=timezone.utc)
    test_labels = [
        (row["attempt_id"], not row["succeeded"])
        for row in attempts
        if row["attempt_ts"] >= split_ts
    ]
    assert sorted(row[:2] for row in rows) == sorted(test_labels)
    assert all(0 <= probability <= 1 for *_, probability in rows)
    class_counts = Counter(
        (row["attempt_ts"] >= split_ts, row["succeeded"]) for row in attempts
    )
    if len(class_counts) == 4 and min(class_counts.values()) >= 25:
        assert roc_area([row[1:] for row in rows]) >= 0.7


@guarantee
def cluster_channel_behaviour(rows, tables_dir):
    updates_by_direction = defaultdict(list)
    for update in filter(
        None,
        map(
            exact.update_of,
            {row["payload"] for row in exact.read_valid_rows(tables_dir)},
        ),
    ):
        updates_by_direction[update.channel, update.direction].append(update)
    expected_features = {
        key: (
            len(updates),
            pytest.approx(fmean(update.disabled for update in updates)),
            len({update.fee_ppm for update in updates}),
            pytest.approx(fmean(math.log1p(update.fee_ppm) for update in updates)),
        )
        for key, updates in updates_by_direction.items()
        if len(updates) >= 3
    }
    assert {row[:2]: row[2:6] for row in rows} == expected_features and len(
        rows
    ) == len(expected_features)
    assert {row[6] for row in rows} <= {0, 1, 2, 3}
    assert len({row[2:] for row in rows}) == len({row[2:6] for row in rows})
    if len(rows) >= 100:
        points = np.array(
            [(math.log(row[2]), row[3], math.log(row[4]), row[5]) for row in rows]
        )
        points = (points - points.mean(0)) / np.maximum(points.std(0), 1e-9)
        labels = np.array([row[6] for row in rows])
        within_cluster_sse = sum(
            points[labels == label].var(0).sum() * (labels == label).sum()
            for label in set(labels)
        )
        assert within_cluster_sse <= 0.5 * (points**2).sum()


@guarantee
def detect_feed_anomalies(rows, tables_dir):
    volume = _count_hourly_messages(tables_dir)
    hour_count = (max(volume) - min(volume)) // HOUR + 1 if volume else 0
    hours = [min(volume) + i * HOUR for i in range(hour_count)]
    assert sorted(row[:2] for row in rows) == [(hour, volume[hour]) for hour in hours]
    assert all(0 <= row[2] < math.inf for row in rows)
    assert sum(row[-1] for row in rows) <= 0.15 * len(rows)
    for hour, message_count, *_, is_anomaly in rows:
        same_hour_counts = [volume[other] for other in hours if other.hour == hour.hour]
        if (
            len(same_hour_counts) >= 7
            and median(same_hour_counts) >= 50
            and not median(same_hour_counts) / 10
            < message_count
            < 4 * median(same_hour_counts)
        ):
            assert is_anomaly


@guarantee
def export_replay_archives(rows, tables_dir):
    sequence = enumerate(
        exact.replay_sequence(exact.find_occurrences(exact.archives(tables_dir))), 1
    )
    expected = [
        (
            position,
            exact.get_message_type(payload),
            subject,
            exact.sha(payload),
            len(payload),
        )
        for position, (subject, payload) in sequence
    ]
    assert [row[:-1] for row in sorted(rows)] == expected
    names = [row[-1] for row in sorted(rows)]
    assert names == sorted(names) and all(name.endswith(".gsp.bz2") for name in names)
