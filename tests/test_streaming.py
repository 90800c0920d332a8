"""Streaming jobs on small feeds built in the test (made-up users and groups)."""

import json
import os
import time
from datetime import datetime

import pytest

from changefold.streaming import jobs as SJ
from changefold.workspace import run_folder


def user(uid, name):
    return json.dumps({"id": uid, "name": name, "group": None})


def write_files(spark, folder, files):
    """Write each list of (log, seq, key, value) rows as one feed file, oldest first."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    base = time.time() - 100 * len(files)
    for i, rows in enumerate(files):
        data = [(log, seq, 0, datetime(2026, 3, 1, 0, 0, seq % 60), key, value, None) for log, seq, key, value in rows]
        part = f"{folder}/_tmp{i}"
        spark.createDataFrame(data, SJ.FEED_SCHEMA).coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(os.path.join(local, f"_tmp{i}")) if n.endswith(".parquet"))
        target = os.path.join(local, f"part-{i:05d}.parquet")
        os.link(os.path.join(local, f"_tmp{i}", name), target)
        os.utime(target, (base + 100 * i, base + 100 * i))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture
def base(spark):
    return run_folder(spark, "stream-test")


def test_member_list_stream_equals_batch(spark, base):
    from changefold.plans import jobs

    def grouped(uid, name, group):
        return json.dumps({"id": uid, "name": name, "group": group})

    rows = [
        [("grouped_users", 1, "u1", grouped("u1", "A", "g1")), ("grouped_users", 2, "u2", grouped("u2", "B", "g1"))],
        [("grouped_users", 3, "u1", grouped("u1", "A", "g2")), ("grouped_users", 4, "u2", grouped("u2", "B2", "g1"))],
        [("grouped_users", 5, "u2", grouped("u2", "B2", None)), ("grouped_users", 6, "u1", None)],
    ]
    feed = f"{base}/feed"
    os.makedirs(feed[len("file:"):] if feed.startswith("file:") else feed)
    write_files(spark, feed, rows)
    run(SJ.member_lists(spark, feed, f"{base}/out", f"{base}/ckpt", files_per_batch=1))
    streamed = sorted(
        (r.group_id, r.seq, r.pos, None if r.members is None else [tuple(m) for m in r.members])
        for r in spark.read.parquet(f"{base}/out").collect()
    )
    tables = run_folder(spark, "stream-batch")
    flat = [r for batch in rows for r in batch]
    spark.createDataFrame(
        [(seq, 0, datetime(2026, 3, 1, 0, 0, seq), key, value) for _log, seq, key, value in flat],
        "seq bigint, source_partition int, ts timestamp, key string, value string",
    ).write.parquet(f"{tables}/grouped_users.parquet")
    batch = sorted(
        (r.group_id, r.seq, r.pos, None if r.members is None else [tuple(m) for m in r.members])
        for r in jobs.retracting_aggregate(spark, tables).collect()
    )
    assert streamed == batch
    assert ("g1", 5, 0, None) in streamed
