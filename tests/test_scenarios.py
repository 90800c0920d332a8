"""Classic change-log scenarios on small made-up logs, through the batch jobs."""

import json
from datetime import datetime, timedelta

import pytest

from changefold.plans import jobs
from changefold.workspace import run_folder

T0 = datetime(2026, 3, 1, 10, 0, 0)


def user(uid, name):
    return json.dumps({"id": uid, "name": name, "group": None})




class Log:
    """Builds the logs of one scenario in one shared seq order."""

    def __init__(self):
        self.rows = {"user_lists": [], "user_records": [], "grouped_users": [], "group_assignments": []}
        self.seq = 0

    def add(self, log, key, value, ts=None):
        self.seq += 1
        self.rows[log].append((self.seq, 0, ts or T0 + timedelta(seconds=self.seq), key, value))
        return self

    def lists(self, group, ids, ts=None):
        return self.add("user_lists", group, None if ids is None else json.dumps(ids), ts)

    def user(self, uid, name):
        return self.add("user_records", uid, None if name is None else user(uid, name))

    def write(self, spark):
        folder = run_folder(spark, "scenario")
        schema = "seq bigint, source_partition int, ts timestamp, key string, value string"
        for name, rows in self.rows.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder


def snapshot(spark, folder):
    return sorted((r.group_id, r.position, r.user_key, r.name) for r in jobs.user_groups_snapshot(spark, folder).collect())


def changelog(spark, folder):
    return [(r.group_id, r.value) for r in jobs.user_groups_changelog(spark, folder).orderBy("seq", "pos").collect()]


def names(value):
    return None if value is None else [m["id"] for m in json.loads(value)]


def test_rotation_moves_every_user_to_the_next_group(spark):
    log = Log()
    n = 1000
    for i in range(1, n + 1):
        log.lists(f"grp{i}", [f"user{i}"]).user(f"user{i}", "john doe")
    for i in range(1, n + 1):
        log.lists(f"grp{i}", [])
    for i in range(1, n + 1):
        log.lists(f"grp{i + 1}", [f"user{i}"])
    folder = log.write(spark)
    assert snapshot(spark, folder) == sorted((f"grp{i + 1}", 1, f"user{i}", "john doe") for i in range(1, n + 1))


def test_data_explosion_counts_every_change(spark):
    log = Log()
    log.lists("group1", [f"u{i}" for i in range(1, 11)]).lists("group2", [f"u{i}" for i in range(11, 21)])
    for i in range(1, 21):
        log.user(f"u{i}", "-")
    log.lists("group1", [f"u{i}" for i in range(2, 11)]).lists("group2", [f"u{i}" for i in range(11, 21)] + ["u1"])
    folder = log.write(spark)
    assert len(changelog(spark, folder)) == 41
    sizes = {r.group_id: r.members for r in jobs.group_sizes(spark, folder).collect()}
    assert sizes == {"group1": 9, "group2": 11}


@pytest.mark.parametrize("rows_per_bucket", [None, "7"])
def test_per_commit_log_is_the_last_update_of_each_second(spark, rows_per_bucket):
    log = Log()
    for i in range(6):
        log.user(f"u{i}", f"name {i}")
    # Several changes share a second, and one list comes with an older timestamp.
    for i, ids in enumerate([["u0", "u1"], ["u1"], [], ["u2", "u3", "u4"], None, ["u5"], ["u5", "u0"], ["u1"]]):
        log.lists(f"grp{i % 2}", ids, ts=T0 + timedelta(seconds=i // 3 if i != 6 else 0, milliseconds=i))
    folder = log.write(spark)
    if rows_per_bucket:
        spark.conf.set("changefold.rowsPerBucket", rows_per_bucket)
    try:
        every = jobs.user_groups_changelog(spark, folder).orderBy("seq", "pos").collect()
        got = jobs.user_groups_per_commit(spark, folder).collect()
    finally:
        spark.conf.unset("changefold.rowsPerBucket")
    last = {(r.group_id, r.ts.replace(microsecond=0)): (r.seq, r.pos, r.value) for r in every}
    assert len(last) < len(every)
    assert {(r.group_id, r.window_start): (r.seq, r.pos, r.value) for r in got} == last and len(got) == len(last)


def test_lost_member_under_last_write_but_not_association(spark):
    log = Log().user("u1", "A").lists("grp1", ["u1"]).lists("grp2", ["u1"]).lists("grp1", [])
    folder = log.write(spark)
    assert snapshot(spark, folder) == []
    assert [tuple(r) for r in jobs.user_groups_association(spark, folder).collect()] == [("grp2", "u1", "u1", "A")]
    assert [tuple(r) for r in jobs.lost_members(spark, folder).collect()] == [("grp2", "u1", None)]


def test_group_delete_retracts_each_stored_entry(spark):
    log = Log().lists("grp1", ["u1", "u1"]).lists("grp1", None).lists("grp9", None)
    folder = log.write(spark)
    rows = [(r.user_id, r.group_id) for r in jobs.retracting_flat_map(spark, folder).orderBy("seq", "pos").collect()]
    assert rows == [("u1", "grp1"), ("u1", "grp1"), ("u1", None), ("u1", None)]


def test_removal_is_one_delete_per_distinct_id(spark):
    log = Log().lists("grp1", ["u1", "u1", "u2"]).lists("grp1", ["u2"])
    folder = log.write(spark)
    rows = [(r.user_id, r.group_id) for r in jobs.retracting_flat_map(spark, folder).where("seq = 2").orderBy("pos").collect()]
    assert rows == [("u2", "grp1"), ("u1", None)]


def test_renamed_member_moves_to_the_end(spark):
    log = Log().user("u1", "A").user("u2", "B").lists("grp1", ["u1", "u2"]).user("u1", "A2")
    folder = log.write(spark)
    assert snapshot(spark, folder) == [("grp1", 1, "u2", "B"), ("grp1", 2, "u1", "A2")]


def test_deleted_user_empties_group_and_returns(spark):
    log = Log().user("u1", "A").lists("grp1", ["u1"]).user("u1", None).user("u1", "A")
    folder = log.write(spark)
    assert [(g, names(v)) for g, v in changelog(spark, folder)] == [("grp1", ["u1"]), ("grp1", None), ("grp1", ["u1"])]


def test_member_waits_for_its_user_record(spark):
    log = Log().lists("grp1", ["u3"]).user("u3", "C")
    folder = log.write(spark)
    assert [(g, names(v)) for g, v in changelog(spark, folder)] == [("grp1", ["u3"])]


def test_late_timestamp_still_applies_in_arrival_order(spark):
    log = Log().user("u1", "A").user("u2", "B")
    log.lists("grp1", ["u1"], ts=T0 + timedelta(hours=10)).lists("grp1", ["u2"], ts=T0 + timedelta(hours=9))
    folder = log.write(spark)
    assert snapshot(spark, folder) == [("grp1", 1, "u2", "B")]
    gone = jobs.retracting_flat_map(spark, folder).where("group_id is null").collect()
    assert [(r.user_id, r.ts) for r in gone] == [("u1", T0 + timedelta(hours=9))]


def test_only_member_updated_in_place_gives_no_delete(spark):
    log = Log().user("u1", "A").lists("grp1", ["u1"]).user("u1", "A2")
    folder = log.write(spark)
    assert [(g, names(v)) for g, v in changelog(spark, folder)] == [("grp1", ["u1"]), ("grp1", ["u1"])]


def test_null_group_leaves_the_group(spark):
    log = Log()
    log.add("grouped_users", "u1", json.dumps({"id": "u1", "name": "A", "group": "grp1"}))
    log.add("grouped_users", "u1", json.dumps({"id": "u1", "name": "A", "group": None}))
    folder = log.write(spark)
    rows = [(r.group_id, r.members) for r in jobs.retracting_aggregate(spark, folder).orderBy("seq", "pos").collect()]
    assert [(g, None if m is None else [x.id for x in m]) for g, m in rows] == [("grp1", ["u1"]), ("grp1", None)]
    assert [tuple(r) for r in jobs.empty_group_tombstones(spark, folder).collect()] == [("grp1", 2)]


@pytest.mark.parametrize("bad", ["[bad", "", "null", "{'a': 1}"])
def test_invalid_list_is_skipped_not_a_delete(spark, bad):
    # Made-up malformed list values.
    log = Log().user("u1", "A").lists("grp1", ["u1"]).add("user_lists", "grp1", bad)
    folder = log.write(spark)
    assert snapshot(spark, folder) == [("grp1", 1, "u1", "A")]
    reasons = [r.reason for r in jobs.validate_input_logs(spark, folder).collect()]
    assert reasons == ["empty" if bad == "" else ("wrong_shape" if bad == "null" else "not_json")]


def test_publishing_twice_appends_nothing_the_second_time(spark, small):
    from changefold.plans import user_groups as UG
    from changefold.sources.logs import load_table

    lists, users = load_table(spark, small, "user_lists"), load_table(spark, small, "user_records")
    published = load_table(spark, small, "published_groups")
    out_log = run_folder(spark, "publish") + "/log"
    first = jobs.publish_changes(spark, UG.snapshot(lists, users), published, out_log)
    assert first.count() > 0
    second = jobs.publish_changes(spark, UG.snapshot(lists, users), published, out_log)
    assert second.count() == 0
    assert spark.read.parquet(out_log).count() == first.count()
