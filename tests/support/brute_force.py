"""Brute-force reference implementations of the plans that can't be expressed in SQL.

`EXPECTED` maps each plan name to a function that computes its exact rows from a directory of tables.
"""

import base64
import bz2
import hashlib
import heapq
import re
import struct
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timezone
from functools import reduce
from operator import xor

from hearsay.sources import tables
from tests.support.tables import read_rows
from tests.support.wire import make_archive, prefix

MESSAGE_TYPES = {
    b"\x01\x00": "channel_announcement",
    b"\x01\x01": "node_announcement",
    b"\x01\x02": "channel_update",
}
EXPECTED = {}

Archive = namedtuple("Archive", "path time stored plain verdict records")
Update = namedtuple(
    "Update", "time payload channel direction disabled expiry_delta base_fee fee_ppm"
)


def expected(model):
    EXPECTED[model.__name__] = model
    return model


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def get_message_type(data: bytes) -> str:
    return MESSAGE_TYPES.get(
        data[:2], "wrapped_unknown" if len(data) > 1 and data[0] == 10 else "invalid"
    )


def payload_of(body: bytes | None) -> bytes | None:
    if get_message_type(body or b"") == "invalid":
        return None
    if envelope := re.match(rb"\x0a([\x80-\xff]{0,9}[\x00-\x7f])(.*)", body, re.DOTALL):
        declared_length = sum(
            (byte % 128) * 128**i for i, byte in enumerate(envelope[1])
        )
        if (
            declared_length <= len(envelope[2])
            and envelope[2][:declared_length][:2] in MESSAGE_TYPES
        ):
            return envelope[2][:declared_length]
    return body


def read_valid_rows(tables_dir) -> list[dict]:
    rows = [
        {**row, "payload": payload_of(row["body"])}
        for row in read_rows(tables_dir, tables.FEED)
    ]
    return sorted((row for row in rows if row["payload"]), key=lambda row: row["seq"])


def read_stored_ids(tables_dir) -> dict[bytes, int]:
    return {
        row["payload"]: row["message_id"]
        for row in read_rows(tables_dir, tables.SEEN_MESSAGES)
    }


def name_time(path: str) -> datetime | None:
    match = re.match(
        r"frames-(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)", path.rpartition("/")[2], re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None


def decompress_bz2(compressed: bytes) -> bytes | None:
    decompressed = b""
    while True:
        decompressor = bz2.BZ2Decompressor()
        try:
            decompressed += decompressor.decompress(compressed)
        except OSError:
            return None
        if not decompressor.eof:
            return None
        if not (compressed := decompressor.unused_data):
            return decompressed


def parse_archive(content: bytes | None) -> tuple[str, list[bytes]]:
    if content is None or not content.startswith(make_archive([])):
        return "bad_compression" if content is None else "bad_header", []
    records, remaining = [], memoryview(content)[4:]
    while remaining:
        width = {253: 3, 254: 5, 255: 9}.get(remaining[0], 1)
        length = int.from_bytes(remaining[width > 1 : width], "big")
        if len(remaining) >= width and prefix(length) != remaining[:width]:
            return "bad_length", records
        if len(remaining) < width + length:
            return "truncated", records
        records.append(bytes(remaining[width : width + length]))
        remaining = remaining[width + length :]
    return "ok", records


def archives(tables_dir) -> list[Archive]:
    """Return all archives sorted by file name timestamp (undated last), then by path."""
    parsed = []
    for row in read_rows(tables_dir, tables.ARCHIVE_FILES):
        path, raw = row["file_path"], row["file_content"]
        if raw is not None and path.endswith((".gsp", ".gsp.bz2")):
            content = decompress_bz2(raw) if path.endswith(".bz2") else raw
            parsed.append(
                Archive(path, name_time(path), raw, content, *parse_archive(content))
            )
    return sorted(
        parsed, key=lambda archive: (archive.time is None, archive.time, archive.path)
    )


def find_occurrences(
    source_archives, key_fn=lambda record: record
) -> dict[bytes, list[tuple[Archive, int]]]:
    occurrences = defaultdict(list)
    for archive in source_archives:
        for record_number, record in enumerate(archive.records, 1):
            occurrences[key_fn(record)].append((archive, record_number))
    occurrences.pop(None, None)
    return occurrences


@expected
def read_archives(tables_dir):
    for archive in archives(tables_dir):
        offset = 4
        for record_number, record in enumerate(archive.records, 1):
            yield archive.path, record_number, offset, len(record), sha(
                record
            ), get_message_type(record), archive.time
            offset += len(prefix(len(record)) + record)


@expected
def audit_archives(tables_dir):
    for archive in archives(tables_dir):
        bytes_read = (
            0 if archive.verdict == "bad_header" else len(make_archive(archive.records))
        )
        bytes_unread = (
            None if archive.plain is None else len(archive.plain) - bytes_read
        )
        yield archive.path, len(archive.stored), archive.verdict, len(
            archive.records
        ), sum(map(len, archive.records)), bytes_unread


@expected
def load_archives_strict(tables_dir):
    groups = defaultdict(list)
    for archive in archives(tables_dir):
        for record in archive.records if archive.verdict == "ok" else []:
            groups[
                str(archive.time.date()) if archive.time else "undated",
                get_message_type(record),
            ].append((archive.path, record))
    for key, rows in groups.items():
        paths, records = zip(*rows)
        yield *key, len(set(paths)), len(records), len(set(records)), sum(
            map(len, records)
        )


@expected
def recompress_archives(tables_dir):
    for archive in archives(tables_dir):
        if archive.path.endswith(".gsp"):
            old_size = len(archive.stored)
            new_size = len(bz2.compress(archive.stored, 9))
            yield archive.path, archive.path + ".bz2", old_size, new_size, (
                new_size / old_size if old_size else 1.0
            ), sha(archive.stored)


@expected
def rebuild_store_from_archives(tables_dir):
    for message_id, (payload, occurrences) in enumerate(
        find_occurrences(archives(tables_dir), payload_of).items(), 1
    ):
        yield message_id, sha(payload), len(payload), occurrences[0][
            0
        ].path, occurrences[0][1]


@expected
def compare_store_with_archives(tables_dir):
    stored = read_stored_ids(tables_dir)
    archived = find_occurrences(archives(tables_dir))
    for payload in stored.keys() - archived.keys():
        yield sha(payload), len(payload), "not_archived", stored[payload], None
    for record in archived.keys() - stored.keys():
        yield sha(record), len(record), "not_stored", None, min(
            archive.path for archive, _ in archived[record]
        )


@expected
def recover_unarchived_messages(tables_dir):
    stored = read_stored_ids(tables_dir)
    archived = find_occurrences(archives(tables_dir))
    batches = defaultdict(list)
    for payload in sorted(stored.keys() - archived.keys(), key=stored.get):
        batches[stored[payload] // 100_000].append(payload)
    for batch in batches.values():
        checksum = reduce(xor, (int(sha(payload)[:15], 16) for payload in batch))
        name = f"frames-recovered-{stored[batch[0]]:012d}-{stored[batch[-1]]:012d}-{checksum:015x}.gsp.bz2"
        yield name, len(batch), len(make_archive(batch)), sha(make_archive(batch))


@expected
def archive_repeated_records(tables_dir):
    for record, occurrences in find_occurrences(archives(tables_dir)).items():
        if len(occurrences) > 1:
            paths = {archive.path for archive, _ in occurrences}
            wasted_bytes = len(prefix(len(record)) + record) * (len(occurrences) - 1)
            yield sha(record), len(occurrences), len(paths), min(paths), max(
                paths
            ), wasted_bytes


@expected
def compact_archives_daily(tables_dir):
    sources_by_target = defaultdict(list)
    for archive in archives(tables_dir):
        if archive.path.startswith("daily/") and archive.time and archive.records:
            sources_by_target[f"frames-{archive.time:%Y%m%d}0000.gsp.bz2"].append(
                archive
            )
    for name, sources in sources_by_target.items():
        deduped = list(find_occurrences(sources))
        duplicate_count = sum(len(archive.records) for archive in sources) - len(
            deduped
        )
        yield name, len(sources), len(deduped), duplicate_count, len(
            make_archive(deduped)
        ), sha(make_archive(deduped))


@expected
def repair_archives(tables_dir):
    for archive in archives(tables_dir):
        if archive.verdict in ("truncated", "bad_length"):
            repaired = make_archive(archive.records)
            yield archive.path, archive.verdict, "repaired", len(archive.records), len(
                repaired
            ), sha(repaired)
        elif archive.verdict != "ok":
            yield archive.path, archive.verdict, "quarantined", 0, None, None


@expected
def extract_archive_range(tables_dir):
    in_range = [
        archive
        for archive in archives(tables_dir)
        if "2024-12-28" <= str(archive.time) < "2025-01-04"
    ]
    for record, [(first_archive, record_number), *_] in find_occurrences(
        in_range
    ).items():
        if get_message_type(record) == "channel_update":
            yield sha(record), len(
                record
            ), first_archive.time, first_archive.path, record_number


def read_pending_files(tables_dir) -> dict[str, bytes]:
    return {
        row["file_path"]: row["file_content"]
        for row in read_rows(tables_dir, tables.ARCHIVE_FILES)
        if not row["is_link"]
        and row["file_content"] is not None
        and re.fullmatch(r"daily/frames-[^/]*\.gsp(\.bz2)?", row["file_path"])
    }


@expected
def upload_pending_archives(tables_dir):
    paths = {row["file_path"] for row in read_rows(tables_dir, tables.ARCHIVE_FILES)}
    object_names = {
        row["object_name"] for row in read_rows(tables_dir, tables.BUCKET_OBJECTS)
    }
    lines = read_rows(tables_dir, tables.TRACKED_LINES)
    tracked = {
        path for row in lines for path in row["line_text"].strip().split(maxsplit=1)[1:]
    }
    for path, content in read_pending_files(tables_dir).items():
        if path.endswith(".bz2"):
            action, name, size = "upload", path, len(content)
        elif path + ".bz2" in paths:
            yield path, "compress", False, len(content), *[None] * 5
            continue
        else:
            action = "compress"
            name = path + ".bz2"
            size = len(bz2.compress(content, 9))
        yield path, action, True, len(content), name, size, sha(
            content
        ), name in object_names, name not in tracked


@expected
def trace_stored_messages(tables_dir):
    objects = {
        row["object_name"]: row for row in read_rows(tables_dir, tables.BUCKET_OBJECTS)
    }
    lines = read_rows(tables_dir, tables.TRACKED_LINES)
    tracked = {
        path for row in lines for path in row["line_text"].strip().split(maxsplit=1)[1:]
    }
    locations = defaultdict(set)
    for archive in archives(tables_dir):
        name = "daily/" + archive.path.rpartition("/")[2]
        metadata = objects.get(name, {})
        md5 = base64.b64encode(hashlib.md5(archive.stored).digest()).decode()
        if (
            name.endswith(".bz2")
            and metadata.get("md5_hash") == md5
            and metadata["size_bytes"] in (None, len(archive.stored))
        ):
            ranked_stage = (
                (0, "tracked") if {name, archive.path} & tracked else (1, "published")
            )
        else:
            name, ranked_stage = None, (
                (3, "open") if archive.path.startswith("temp/") else (2, "local")
            )
        for record in archive.records:
            locations[record].add((*ranked_stage, archive.path, name))
    for payload, message_id in read_stored_ids(tables_dir).items():
        _, stage, path, _ = min(
            locations[payload], default=(4, "not_found", None, None)
        )
        yield message_id, len(locations[payload]), len(
            {name for *_, name in locations[payload] if name}
        ), stage, path


@expected
def free_local_disk(tables_dir):
    objects = {
        row["object_name"]: row for row in read_rows(tables_dir, tables.BUCKET_OBJECTS)
    }
    lines = (
        row["line_text"].strip().split(None, 1)
        for row in read_rows(tables_dir, tables.TRACKED_LINES)
    )
    tracked = {parts[1] for parts in lines if len(parts) == 2}
    for row in read_rows(tables_dir, tables.ARCHIVE_FILES):
        path = row["file_path"]
        content = row["file_content"]
        if content is None:
            continue
        name = f"daily/{path.rpartition('/')[2]}"
        md5 = base64.b64encode(hashlib.md5(content).digest()).decode()
        metadata = objects.get(name, {})
        if (
            path.endswith(".gsp.bz2")
            and metadata.get("md5_hash") == md5
            and metadata["size_bytes"] in (None, len(content))
        ):
            yield path, True, not tracked & {path, name}, len(
                content
            ), f"https://store.invalid/archive/{name}", None
        else:
            yield path, False, False, 0, None, sha(content)


@expected
def stream_upload_to_bucket(tables_dir):
    before = {
        row["object_name"]: ("kept", None, row["size_bytes"], row["md5_hash"])
        for row in read_rows(tables_dir, tables.BUCKET_OBJECTS)
        if row["object_name"].startswith("daily/")
        and not row["object_name"].endswith("/")
    }
    after = dict(before)
    for path, content in sorted(read_pending_files(tables_dir).items()):
        name, content = (
            (path, content)
            if path.endswith(".bz2")
            else (path + ".bz2", bz2.compress(content, 9))
        )
        md5 = base64.b64encode(hashlib.md5(content).digest()).decode()
        after[name] = (
            "replaced" if name in before else "inserted",
            path,
            len(content),
            md5,
        )
    return [(name, *fields) for name, fields in after.items()]


def announcement_of(payload: bytes) -> tuple[str, str, str] | None:
    """Return the channel ID and both node IDs, or None if the payload isn't a complete channel announcement."""
    tail = payload[260 + int.from_bytes(payload[258:260], "big") :]
    if payload[:2] == b"\x01\x00" and len(tail) >= 172:
        return tuple(field.hex() for field in struct.unpack_from("32x8s33s33s", tail))
    return None


def update_of(payload: bytes) -> Update | None:
    if (
        payload[:2] != b"\x01\x02"
        or len(payload) < 130
        or len(payload) < 130 + 8 * (payload[110] % 2)
    ):
        return None
    channel, timestamp, flags, *policy = struct.unpack_from(">98x8sIxBH8xII", payload)
    return Update(timestamp, payload, channel.hex(), flags % 2, flags % 4 > 1, *policy)


def _iter_channel_directions(payloads, predicate=lambda update: True):
    endpoints = {
        parsed[0]: parsed[1:]
        for parsed in map(announcement_of, sorted(payloads))
        if parsed
    }
    updates = sorted(filter(predicate, filter(None, map(update_of, payloads))))
    for update in {
        (update.channel, update.direction): update for update in updates
    }.values():
        if nodes := endpoints.get(update.channel):
            yield nodes[update.direction], nodes[1 - update.direction], update


@expected
def network_snapshot(tables_dir):
    as_of = datetime(2025, 1, 4, tzinfo=timezone.utc)
    records = find_occurrences(
        archive
        for archive in archives(tables_dir)
        if archive.time and archive.time < as_of
    )
    for src, dst, update in _iter_channel_directions(
        records, lambda update: 0 <= as_of.timestamp() - update.time <= 14 * 86_400
    ):
        yield update.channel, update.direction, src, dst, update.time, *update[4:]


def node_of(payload: bytes) -> tuple[int, bytes, str] | None:
    """Return (timestamp, payload, node ID), or None if the payload isn't a complete node announcement."""
    tail = payload[68 + int.from_bytes(payload[66:68], "big") :]
    if payload[:2] == b"\x01\x01" and len(tail) >= 74 + int.from_bytes(
        tail[72:74], "big"
    ):
        return int.from_bytes(tail[:4], "big"), payload, tail[4:37].hex()
    return None


def replay_sequence(payloads) -> list[tuple[str, bytes]]:
    """Return (channel or node ID, payload) for each message to replay to a new node, in order."""
    announcements = {
        parsed[0]: payload
        for payload in sorted(payloads)
        if (parsed := announcement_of(payload))
    }
    updates = {
        (update.channel, update.direction): update.payload
        for *_, update in _iter_channel_directions(payloads)
    }
    latest_by_node = {
        node: payload
        for _, payload, node in sorted(filter(None, map(node_of, payloads)))
    }
    endpoint_nodes = {
        node
        for payload in announcements.values()
        for node in announcement_of(payload)[1:]
    }
    channel_messages = updates | {
        (channel, -1): payload for channel, payload in announcements.items()
    }
    node_messages = [
        (node, latest_by_node[node])
        for node in sorted(endpoint_nodes & latest_by_node.keys())
    ]
    return [
        (channel, payload) for (channel, _), payload in sorted(channel_messages.items())
    ] + node_messages


def dijkstra(edges: list[tuple], source) -> dict:
    """Return the minimum (cost, hops) to each node reachable from `source` over directed (src, dst, cost) edges."""
    out_edges = defaultdict(list)
    for src, dst, cost in edges:
        out_edges[src].append((dst, cost))
    best, queue = {}, [(0, 0, source)]
    while queue:
        total_cost, hops, node = heapq.heappop(queue)
        if node not in best:
            best[node] = (total_cost, hops)
            for dst, cost in out_edges[node]:
                heapq.heappush(queue, (total_cost + cost, hops + 1, dst))
    return best


@expected
def cheapest_routes(tables_dir):
    edges = [
        (src, dst, update.base_fee + 100 * update.fee_ppm)
        for src, dst, update in _iter_channel_directions(read_stored_ids(tables_dir))
        if src != dst and not update.disabled
    ]
    out_degree = Counter(src for src, _, _ in edges)
    source = min(out_degree, key=lambda node: (-out_degree[node], node), default=None)
    return (
        [(node, *best) for node, best in dijkstra(edges, source).items()]
        if edges
        else []
    )


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def exact_pagerank(adjacency: dict) -> dict:
    scores = dict.fromkeys(adjacency, 0.0)
    for _ in range(150):
        scores = {
            node: 0.15 / len(scores)
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    return scores


def exact_betweenness(adjacency: dict) -> dict:
    betweenness = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        distance, path_counts, bfs_order = {source: 0}, Counter({source: 1}), [source]
        for node in bfs_order:
            for neighbour in adjacency[node]:
                if neighbour not in distance:
                    distance[neighbour] = distance[node] + 1
                    bfs_order.append(neighbour)
                if distance[neighbour] > distance[node]:
                    path_counts[neighbour] += path_counts[node]
        dependency = {}
        for node in reversed(bfs_order[1:]):
            successors = [
                neighbour
                for neighbour in adjacency[node]
                if distance[neighbour] > distance[node]
            ]
            dependency[node] = sum(
                path_counts[node] / path_counts[successor] * (1 + dependency[successor])
                for successor in successors
            )
            betweenness[node] += dependency[node]
    pair_count = (len(adjacency) - 1) * (len(adjacency) - 2)
    return {
        node: total / pair_count if pair_count else 0.0
        for node, total in betweenness.items()
    }
