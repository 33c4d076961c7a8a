"""A small dataset covering all tables, with the edge cases their schemas allow.

All data is synthetic, and much of it is deliberately corrupted. Besides individual edge-case rows, the data
is skewed: one message, hour, channel, hub, process and file name each account for a large share of their table.
"""

import base64
import bz2
import hashlib
import random
import re
from itertools import cycle

from hearsay.sources import tables
from tests.support.tables import write_rows
from tests.support.wire import (
    make_archive,
    ts_at,
    channel_announcement,
    channel_update,
    wrap_in_envelope,
    node_announcement,
)

SECONDS_PER_DAY = 86_400
SNAPSHOT_TIME = 1_735_948_800
HOT_KEY_MESSAGE = channel_update(1, SNAPSHOT_TIME)
EDGE_CASE_BODIES = [
    None,
    b"",
    b"\x01",
    b"\x0a",
    b"\x01\x00",
    b"\x01\x03\xaa",
    b"\xff\x00",
    b"\x0a\x00",
    b"\x0a\x01\x01",
    b"\x0a\x80\x80",
    b"\x0a" + b"\x80" * 10 + b"\x01\x01\x00",
    *(wrap_in_envelope(b"\x01\x00", width=width) for width in range(1, 12)),
    *(
        wrap_in_envelope(b"\x01\x00", stated=2 + 2**power)
        for power in (7, 31, 32, 35, 42, 63, 64, 69)
    ),
    wrap_in_envelope(b"\x01\x00") + b"trailing",
    wrap_in_envelope(b"\xff\x00"),
    wrap_in_envelope(wrap_in_envelope(HOT_KEY_MESSAGE)),
    wrap_in_envelope(HOT_KEY_MESSAGE)[:-1],
    *(b"\x01\x02" + bytes(size - 2) for size in (252, 253, 65_535, 65_536)),
    wrap_in_envelope(b"\x01\x01" + b"\xee" * 100_000),
    channel_update(2, 5, maximum=2**64 - 1),
    channel_update(2, 5, maximum=7)[:-1],
    channel_update(2, 5) + bytes(8),
    channel_update(2, 5)[:-1],
    channel_update(
        2**64 - 1, 2**32 - 1, flags=255, base_fee=2**32 - 1, fee_ppm=2**32 - 1
    ),
    channel_announcement(2**64 - 2, 900, 900, features=b"\x80\x01"),
    channel_announcement(3, 901, 902, features=b"\x01") + b"more",
    channel_announcement(800, 903, 904)[:-1],
    channel_announcement(801, 903, 904)[:259],
    channel_update(800, 9),
    node_announcement(0, 7, b"older"),
    node_announcement(0, 8, b" padded \x00 inside"),
    node_announcement(1, 8, b"\x7f"),
    node_announcement(1, 8, "é控".encode(), addresses=b"\x01" * 7),
    node_announcement(2, 0, b"\xff\xfe", features=b"\x02"),
    node_announcement(3, 2**32 - 1, b""),
    node_announcement(4, 1, b"\xed\xa0\x80"),
    node_announcement(5, 1, b"0" * 31 + b"\x10"),
    node_announcement(900, 1, b"loop"),
    node_announcement(950, 1, b"no channels"),
    node_announcement(951, 1, b"cut", addresses=b"\x01" * 7)[:-1],
]


def _make_network_messages(rng: random.Random) -> list[bytes]:
    """Build messages for a graph with a hub, a long chain, a disconnected ring and some parallel channels."""
    edges = [(0, spoke) for spoke in range(1, 60)] + [
        (node, node + 1) for node in range(59, 78)
    ]
    edges += [(100 + i, 100 + (i + 1) % 6) for i in range(6)] + [
        (0, 1),
        (1, 2),
        (2, 3),
        (5, 59),
    ]
    messages = [
        channel_announcement(channel, *edge) for channel, edge in enumerate(edges, 1)
    ]
    for channel in range(1, len(edges) + 1):
        for flags in (0, 1) if channel > 55 else rng.sample(range(4), 3):
            age = rng.choice([-1, 0, 1, 14 * SECONDS_PER_DAY, 14 * SECONDS_PER_DAY + 1])
            fees = rng.choice([0, 500]), rng.randrange(3)
            messages.append(channel_update(channel, SNAPSHOT_TIME - age, flags, *fees))
    return messages


def _make_feed(rng: random.Random, network_messages: list[bytes]) -> list[tuple]:
    hot_channel_updates = [
        channel_update(7, i // 3, fee_ppm=i // 45 % 2, maximum=i) for i in range(200)
    ]
    other_updates = [
        channel_update(
            rng.randrange(8, 30),
            rng.randrange(9),
            rng.randrange(4),
            fee_ppm=rng.randrange(3),
        )
        for _ in range(200)
    ]
    messages = (
        [HOT_KEY_MESSAGE] * 400
        + hot_channel_updates
        + rng.choices(other_updates + network_messages, k=400)
    )
    bodies = [
        rng.choice([message, wrap_in_envelope(message)]) for message in messages
    ] + EDGE_CASE_BODIES * 2
    rng.shuffle(bodies)
    times = [7_200 + rng.random() * 3_600 for _ in range(500)]
    times += [0, 180, 360.000001, 3_600, SECONDS_PER_DAY - 0.000001, SECONDS_PER_DAY]
    times += [
        SECONDS_PER_DAY + rng.random() * 20 * SECONDS_PER_DAY
        for _ in range(len(bodies) - len(times))
    ]
    headers = [
        None,
        [],
        [("peer", None), ("peer", "b")],
        [("Peer", "c")],
        [(None, "d"), None, ("peer", " e ")],
    ]
    rows = []
    for i, (seconds, body) in enumerate(zip(sorted(times), bodies)):
        lateness = rng.random() * 2 * SECONDS_PER_DAY if i % 50 == 49 else 0
        sent_ts = rng.choice(
            [
                None,
                ts_at(-1_736_121_600),
                ts_at(int(seconds) + 9),
                *[ts_at(int(seconds) - i % 7)] * 7,
            ]
        )
        header = rng.choice([*headers, *[[("peer", "a")]] * 5])
        rows.append((i * 7 - 70, ts_at(seconds - lateness), sent_ts, header, body))
    rows += (
        rng.sample(rows, 30)
        + [next(row for row in rows if row[4] == HOT_KEY_MESSAGE)] * 100
    )
    rng.shuffle(rows)
    return rows


def _make_archive_files(
    rng: random.Random, network_messages: list[bytes]
) -> list[tuple]:
    def random_archive() -> bytes:
        return make_archive(
            rng.choices(
                [
                    HOT_KEY_MESSAGE,
                    *network_messages[:30],
                    *(body or b"" for body in EDGE_CASE_BODIES[:34]),
                ],
                k=25,
            )
        )

    valid = random_archive()
    compressed = bz2.compress(random_archive())
    contents = {
        "daily/frames-202412280000.gsp": make_archive(network_messages),
        "daily/frames-202412272359.gsp.bz2": bz2.compress(random_archive()),
        "daily/frames-202412280100.gsp": random_archive(),
        "daily/frames-202412280100.gsp.bz2": bz2.compress(random_archive()),
        "daily/frames-202412280100-100.gsp.bz2": bz2.compress(valid[:3])
        + bz2.compress(b"")
        + bz2.compress(valid[3:]),
        "daily/frames-202412290000.gsp": random_archive()[:-1],
        "daily/frames-202412290100.gsp": random_archive() + b"\xfd\x01",
        "daily/frames-202412290200.gsp.bz2": bz2.compress(
            random_archive() + b"\xfd\x00\xfc" + bytes(252)
        ),
        "daily/frames-202412290300.gsp": random_archive() + b"\xff" * 9 + b"rest",
        "daily/frames-202412290400.gsp": make_archive([]) + b"\xfe\x00\x00\xff\xff",
        "daily/frames-202412290500.gsp.bz2": bz2.compress(make_archive([]) + b"\x05"),
        "daily/frames-202412300000.gsp": make_archive([]),
        "daily/frames-202412300100.gsp": b"",
        "daily/frames-202412300200.gsp": b"GSP",
        "daily/frames-202412300300.gsp": b"GSP\x02" + valid[4:],
        "daily/frames-202412300400.gsp.bz2": b"",
        "daily/frames-202412300500.gsp.bz2": compressed[:-1],
        "daily/frames-202412300600.gsp.bz2": compressed + b"garbage",
        "daily/frames-202412300700.gsp.bz2": valid,
        "daily/frames-202412300800.gsp.bz2": bz2.compress(b""),
        "daily/frames-202412300900.gsp.bz2": bz2.compress(b"no header") + b"B",
        "daily/frames-202412310000.gsp": make_archive(
            [b"", b"", bytes(252), bytes(253), bytes(65_536)] + [HOT_KEY_MESSAGE] * 300
        ),
        "daily/frames-202501040000.gsp": make_archive(
            [channel_update(1, SNAPSHOT_TIME, fee_ppm=77)]
        ),
        "daily/frames-202502300000.gsp": random_archive(),
        "daily/frames-rescued a%20b:c*.gsp": random_archive(),
        "daily/_hidden.gsp": random_archive(),
        "daily/2024/frames-202412280100.gsp.bz2": compressed,
        "daily/a/b/c/frames-2024122802009 réédité.gsp": random_archive(),
        "temp/frames-202501031200.gsp": random_archive()[:-3],
        "daily/frames-202412280300.GSP": random_archive(),
        "daily/frames-202412280400.gsp.tmp": random_archive(),
        "daily/frames-202412280500.gsp": random_archive(),
        "daily/frames-202412280600.gsp": None,
    }
    rows = [
        (path, False, ts_at(rng.randrange(SECONDS_PER_DAY)), content)
        for path, content in contents.items()
    ]
    links = [
        ("daily/frames-202412280500.gsp.bz2", None),
        ("daily/frames-202412280700.gsp.bz2", compressed),
    ]
    return rows + [(path, True, ts_at(0), content) for path, content in links]


def _make_bucket_objects(rng: random.Random, files: list[tuple]) -> list[tuple]:
    sizes = [
        None,
        0,
        1023,
        1024,
        1280,
        1792,
        1_048_575,
        1_048_576,
        2**30 - 1,
        2**30 + 2**27,
        2**30 + 3 * 2**27,
        2**50,
    ]
    names = [
        f"daily/frames-202410{day:02d}{hour:02d}17.gsp.bz2"
        for day in (1, 2, 9)
        for hour in range(0, 24, day)
    ]
    names += [f"daily/copy-{i}/frames-202410010017.gsp.bz2" for i in range(30)]
    names += [
        "daily/",
        "daily/2024/",
        "Daily/frames-202410030000.gsp.bz2",
        "staging/x",
        "daily/with space",
        "daily/é",
    ]
    names += [
        "daily/old-frames-12-frames-1999x",
        "daily/frames-000001010000.gsp",
        "daily/\U0001f600",
        "daily/\uff5e",
    ]
    times = [None, ts_at(59.9), ts_at(-1e7)]
    hashes = [None, "", "abcdefghij"]
    rows = [
        (name, size, rng.choice(times), rng.choice(hashes))
        for name, size in zip(names, cycle(sizes))
    ]
    local_files = [
        (path, content)
        for path, *_, content in files
        if content and re.fullmatch(r"daily/[^/]*\.bz2", path)
    ]
    for i, (path, content) in enumerate(local_files[1:]):
        md5 = base64.b64encode(hashlib.md5(content).digest()).decode()
        size, md5 = [
            (len(content), md5),
            (None, md5),
            (1, md5),
            (len(content), ""),
            (len(content), "other"),
        ][i % 5]
        rows.append((path, size, ts_at(0), md5))
    return rows


def _make_tracked_lines(objects: list[tuple], files: list[tuple]) -> list[tuple]:
    lines = [
        "here",
        "|origin (untrusted)",
        "",
        " \t",
        "X_ \u00a0",
        "X_ daily/",
        "X_ staging/x",
        "X_ daily/e\u0301",
    ]
    lines += [
        "\u3000X_\u00a0\tdaily/with space\u2003\r",
        "X_  two\nlines \u0085",
        "X_ \u200bdaily/zero-width",
    ]
    lines += [
        f"X_ {name}"
        for name, *_ in objects[::3] + objects[::6] + files[::2] + files[-1:]
    ]
    lines += [
        f"_X {name.replace('daily/', 'daily/2024/')}" for name, *_ in objects[1::4]
    ]
    return list(enumerate(lines))


def _make_metric_ops(rng: random.Random) -> list[tuple]:
    times = [
        "2025-01-06T03:59:59.5Z",
        "2025-01-06T04:00:30.999999Z",
        "2025-01-06T03:59:00Z",
    ]
    times += ["2025-01-06T08:30:00+05:30", "2025-01-06 03:00:00Z", "yesterday"]
    times += [
        "2025-01-01T00:00:00-23:59",
        "2025-01-06T00:00:00",
        "2025-02-30T00:00:00Z",
        "2025-01-06T24:00:00Z",
        "",
    ]
    times += [
        "2025-01-06T00:00:60Z",
        "2025-01-06T00:00:00.1234567Z",
        "2025-01-06T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    values = [
        None,
        0.0,
        -5.5,
        59.9,
        60.0,
        1023.9,
        1280.0,
        3599.0,
        3600.0,
        1.25 * 2**30,
        float("nan"),
        float("inf"),
    ]
    ops = [
        (process, "bridge.last_processed_time", "set", 1.0, text)
        for process, text in enumerate(times, 10)
    ]
    for key in (
        "archiver.current_file_bytes",
        "archiver.seconds_since_rotation",
        "archiver.last_processed_time",
    ):
        ops += [
            (process, key, "set", value, None)
            for process, value in enumerate(values, 10)
        ]
    ops.append((99, "dedup.errors", "Increment", 1.0, None))
    changes = [
        ("set", None, None),
        ("set", 2.5, None),
        ("set", 1.0, "12"),
        ("reset", 7.0, "x"),
        ("noop", 1.0, None),
    ]
    increments = [
        ("increment", None, None),
        ("increment", -0.25, "ignored"),
        ("increment", 3.0, None),
    ]
    keys = [
        "dedup.errors",
        "Dedup.errors",
        "dedup_cache.hits",
        "dedup.db_size",
        "archiver.current_file",
    ]
    ops += [
        (rng.randrange(1, 6), rng.choice(keys), *rng.choice(changes + increments * 2))
        for _ in range(250)
    ]
    rng.shuffle(ops)
    for change in [increments[0], *changes]:
        ops += [
            (1, "dedup.incoming", *op)
            for op in [change, *rng.choices(increments, k=55)]
        ]
    ops += [
        (1, "bridge.invalid", *op)
        for op in [changes[2], *rng.choices(increments, k=90)]
    ]
    rows = [
        (
            3 * i,
            process,
            ts_at(min(4 * 3_600, i * 25 - rng.choice([0, 0, 0, 4_000]))),
            *rest,
        )
        for i, (process, *rest) in enumerate(ops)
    ]
    return rows + rng.sample(rows, 60)


def _make_status_ops(rng: random.Random) -> list[tuple]:
    services = ["bridge", "dedup", "archiver", "syncer", "uploader", "Bridge"]
    kinds = [
        ("status", "error"),
        ("status", "error"),
        ("status", "running"),
        ("status", None),
        ("message", None),
    ]
    kinds.append(("other", "error"))
    ops = [
        (rng.randrange(1, 9), rng.choice(services), *rng.choice(kinds))
        for _ in range(200)
    ]
    for status, run_length in [
        ("error", 70),
        ("running", 1),
        ("error", 2),
        (None, 45),
        ("error", 50),
    ]:
        ops += [(1, "bridge", "status", status)] * run_length
    ops += [
        (50, "uploader", "status", "running"),
        (51, "dedup", "message", None),
        (1, "bridge", "message", None),
    ]
    rows = [
        (
            i,
            process,
            ts_at(i * 90 - rng.choice([0, 0, 20_000])),
            *rest,
            rng.choice([None, "", "lost\nline"]),
        )
        for i, (process, *rest) in enumerate(ops)
    ]
    return rows + rng.sample(rows, 40)


def _make_upload_attempts(rng: random.Random, objects: list[tuple]) -> list[tuple]:
    names = [name.removeprefix("daily/") for name, *_ in objects[:25]] + [
        f"gone-{i}.gsp" for i in range(25)
    ]
    rows = []
    for attempt_id in range(240):
        name = (
            "stuck.gsp"
            if attempt_id % 3 == 0
            else rng.choice(names).removesuffix(rng.choice(["", ".bz2"]))
        )
        succeeded = (
            not name.startswith(("stuck", "gone-1", "frames-2024100100"))
            and rng.random() < 0.9
        )
        attempt_ts = ts_at(-60 * SECONDS_PER_DAY + attempt_id // 4 * SECONDS_PER_DAY)
        size = rng.choice([None, 0, -1, 10**6, 2**63 - 1])
        error = rng.choice([None, "", f"error\n{attempt_id}"])
        rows.append(
            (attempt_id, attempt_id // 5, attempt_ts, name, size, succeeded, error)
        )
    return rows


def _make_repository_reports() -> list[tuple]:
    files_label = "annexed files in working tree:"
    size_label = "size of annexed files in working tree:"
    sizes = [
        "1.2 MB",
        "512 B",
        "3 kb",
        "0.5\tTb ",
        "1.9 megabytes",
        "12",
        "x MB",
        "",
        "1 GB (+ 1)",
        "1,5 GB",
        ".5 GB",
    ]
    sizes += [
        "1. GB",
        "8388608 TB",
        "8388607.5 TB",
        "1\u00a0GB",
        "-1 KB",
        "\u0661 KB",
        "9" * 400 + " B",
    ]
    texts = [
        None,
        "",
        f"{size_label} 1 KB",
        f"{files_label} 1\n{files_label} two",
        f"{files_label} two\n \t{files_label}007\r\n",
        f"x {files_label} 3",
    ]
    texts += [
        f"{files_label.upper()} 3",
        f"{files_label} {'9' * 30}",
        f"{files_label} 1 2",
        f"{files_label}\n5",
    ]
    texts += [f"x\r{files_label} 4", f"{files_label} +5"]
    texts += [
        f"{files_label} 2\r\n  {size_label} 7 B\n{size_label}{text}\r\nend"
        for text in sizes
    ]
    return [
        (report_id, report_id % 7, ts_at(-(report_id // 20)), text)
        for report_id, text in enumerate(texts)
    ]


def write_edge_case_tables(tables_dir, seed: int = 1) -> None:
    rng = random.Random(seed)
    network_messages = _make_network_messages(rng)
    files = _make_archive_files(rng, network_messages)
    objects = _make_bucket_objects(rng, files)
    stored_payloads = dict.fromkeys(
        [
            *network_messages,
            b"",
            wrap_in_envelope(channel_update(4, 4)),
            wrap_in_envelope(b"\xff\x00"),
            b"\x01\x00",
        ]
    )
    requested_names = [name.removeprefix("daily/") for name, *_ in objects]
    requested_names += [objects[0][0]] * 60 + [" with space", "DAILY/é"]
    rows_by_table = {
        tables.FEED: _make_feed(rng, network_messages),
        tables.SEEN_MESSAGES: [
            (5 + 3 * i, payload) for i, payload in enumerate(stored_payloads)
        ],
        tables.ARCHIVE_FILES: files,
        tables.BUCKET_OBJECTS: objects,
        tables.TRACKED_LINES: _make_tracked_lines(objects, files),
        tables.ADD_REQUESTS: list(enumerate(requested_names)),
        tables.UPLOAD_ATTEMPTS: _make_upload_attempts(rng, objects),
        tables.METRIC_OPS: _make_metric_ops(rng),
        tables.STATUS_OPS: _make_status_ops(rng),
        tables.REPOSITORY_REPORTS: _make_repository_reports(),
    }
    for table, rows in rows_by_table.items():
        write_rows(table.path(tables_dir), table, rows)
