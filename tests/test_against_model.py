"""Batch jobs compared row for row with the sequential model on small tables."""

import pytest

from changefold.plans import jobs
from tests import model as M


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def same(actual, expected):
    assert len(actual) == len(expected)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module", params=["small", "odd", "odd-bucketed"])
def tables(request, spark):
    """The small tables, the odd tables, and the odd tables with the per-key
    ordered steps split into many seq buckets (the path taken for hot keys)."""
    name = request.param
    if name == "odd-bucketed":
        spark.conf.set("changefold.rowsPerBucket", "97")
        yield request.getfixturevalue("odd")
        spark.conf.unset("changefold.rowsPerBucket")
    else:
        yield request.getfixturevalue(name)


def _as_list(ms):
    return None if ms is None else [tuple(m) for m in ms]


def test_retracting_flat_map(spark, tables):
    got = rows(jobs.retracting_flat_map(spark, tables), ["user_id", "group_id", "seq", "pos", "ts"])
    same(got, M.retracting_flat_map(M.load(tables, "user_lists")))


def test_removed_keys_and_cascade(spark, tables):
    lists = M.load(tables, "user_lists")
    same(rows(jobs.removed_keys(spark, tables), ["group_id", "seq", "user_id"]), M.removed_keys(lists))
    same(rows(jobs.cascade_delete(spark, tables), ["group_id", "seq", "pos", "user_id"]), M.cascade_delete(lists))


def test_association_and_explode(spark, tables):
    lists = M.load(tables, "user_lists")
    same(rows(jobs.association_flat_map(spark, tables), ["group_id", "user_id", "seq", "present"]), M.association_flat_map(lists))
    same(rows(jobs.explode_members(spark, tables), ["group_id", "seq", "pos", "user_id"]), M.explode_members(lists))


def test_membership_intervals(spark, tables):
    got = rows(jobs.membership_intervals(spark, tables), ["user_id", "group_id", "from_seq", "to_seq"])
    same(got, M.membership_intervals(M.load(tables, "user_lists")))


def test_user_tables(spark, tables):
    users = M.load(tables, "user_records")
    same(rows(jobs.latest_by_key(spark, tables), ["key", "seq", "user_id", "name"]), M.latest_by_key(users))
    same(rows(jobs.table_changes(spark, tables), ["key", "seq", "old_value", "new_value"]), M.table_changes(users))
    same(rows(jobs.drop_noop_updates(spark, tables), ["key", "seq", "value"]), M.drop_noop_updates(users))


def test_snapshot(spark, tables):
    got = rows(jobs.user_groups_snapshot(spark, tables), ["group_id", "position", "user_key", "user_id", "name"])
    same(got, M.snapshot(M.load(tables, "user_lists"), M.load(tables, "user_records")))


def test_association_mode(spark, tables):
    got = rows(jobs.user_groups_association(spark, tables), ["group_id", "user_key", "user_id", "name"])
    same(got, M.association(M.load(tables, "user_lists"), M.load(tables, "user_records")))


def test_table_join_changelog(spark, tables):
    got = rows(jobs.table_join_changelog(spark, tables), ["user_key", "seq", "is_delete", "user_id", "name", "group_id"])
    same(got, M.table_join_changelog(M.load(tables, "user_records"), M.load(tables, "group_assignments")))


def test_foreign_key_join_changelog(spark, tables):
    got = rows(jobs.foreign_key_join_changelog(spark, tables), ["group_id", "user_key", "seq", "is_delete", "user_id", "name"])
    same(got, M.foreign_key_join_changelog(M.load(tables, "user_lists"), M.load(tables, "user_records")))


def test_grouped_users_family(spark, tables):
    grouped = M.load(tables, "grouped_users")
    same(
        rows(jobs.rekey_by_group(spark, tables), ["group_id", "member_key", "seq", "pos", "kind", "user_id", "name"]),
        M.rekey_by_group(grouped),
    )
    agg = [(g, s, p, _as_list(ms)) for g, s, p, ms in rows(jobs.retracting_aggregate(spark, tables))]
    same(agg, M.retracting_aggregate(grouped))
    same(rows(jobs.empty_group_tombstones(spark, tables), ["group_id", "seq"]), M.empty_group_tombstones(grouped))
    same(
        rows(jobs.collect_members(spark, tables), ["group_id", "position", "member_key", "user_id", "name"]),
        M.collect_members(grouped),
    )


def test_validation(spark, tables):
    expected = []
    for name in ["user_lists", "user_records", "group_assignments", "grouped_users"]:
        expected += M.validate(name, M.load(tables, name))
    same(rows(jobs.validate_input_logs(spark, tables), ["log", "seq", "key", "reason"]), expected)


def test_import_keyed_text(spark, tables):
    got = rows(jobs.import_keyed_text(spark, tables), ["topic", "seq", "key", "value", "file_name", "line_no"])
    same(got, M.import_keyed_text(M.load(tables, "keyed_lines")))


def test_group_update_volume(spark, tables):
    from collections import defaultdict

    lists, users = M.load(tables, "user_lists"), M.load(tables, "user_records")
    # The every-change log of the flagship, built by applying the model's rules in order.
    members = defaultdict(dict)
    joined_group, user_live, group_of = {}, {}, {}
    events = [(s, p, "a", (u, g)) for u, g, s, p, _ts in M.retracting_flat_map(lists)]
    events += [(r["seq"], 0, "u", (r["key"], dec)) for r, dec in M.applied(users, M.decode_user)]
    volume = defaultdict(lambda: [0, 0, 0, 0])
    for seq, pos, side, ev in sorted(events, key=lambda e: (e[0], e[1])):
        k = ev[0]
        if side == "a":
            group_of[k] = ev[1]
            emits = user_live.get(k) is not None
        else:
            user_live[k] = ev[1]
            emits = group_of.get(k) is not None
        if not emits:
            continue
        new = None if (side == "a" and ev[1] is None) or (side == "u" and ev[1] is None) else group_of[k]
        old = joined_group.get(k)
        for g in ([old] if old is not None and old != new else []) + ([new] if new is not None else []):
            if g == new:
                members[g][k] = True
            else:
                members[g].pop(k, None)
            v = volume[g]
            v[0] += 1
            v[1] += len(members[g]) == 0
            v[2] += len(members[g])
            v[3] = max(v[3], len(members[g]))
        joined_group[k] = new
    expected = [(g, *v) for g, v in volume.items()]
    got = rows(jobs.group_update_volume(spark, tables), ["group_id", "updates", "deletes", "member_entries", "max_members"])
    same(got, expected)


def test_timestamp_regressions(spark, tables):
    expected = []
    for name in ["user_lists", "user_records", "group_assignments", "grouped_users"]:
        by_key = {}
        for r in sorted(M.distinct(M.load(tables, name)), key=lambda r: r["seq"]):
            if r["key"] is None:
                continue
            prior = by_key.get(r["key"])
            if prior is not None and r["ts"] < prior:
                expected.append((name, r["key"], r["seq"], r["ts"], prior))
            by_key[r["key"]] = r["ts"] if prior is None else max(prior, r["ts"])
    got = rows(jobs.timestamp_regressions(spark, tables), ["log", "key", "seq", "ts", "prior_max_ts"])
    same(got, expected)


def test_split_tombstones_and_amplification(spark, tables):
    users = M.distinct(M.load(tables, "user_records"))
    expected = [(r["seq"], r["key"], "delete" if r["value"] is None else "upsert") for r in users]
    same(rows(jobs.split_tombstones(spark, tables), ["seq", "key", "kind"]), expected)
    report = {r["stage"]: r for r in jobs.amplification_report(spark, tables).collect()}
    flat = M.retracting_flat_map(M.load(tables, "user_lists"))
    assert report["retracting_flat_map"]["records_out"] == len(flat)
    assert report["retracting_aggregate"]["records_out"] == report["rekey_by_group"]["records_out"]


def test_encoded_sizes_equal_the_encoded_records(spark, tables):
    from pyspark.sql import functions as F

    from changefold.plans import user_groups as UG
    from changefold.sources.logs import load_table

    groups = UG.snapshot(load_table(spark, tables, "user_lists"), load_table(spark, tables, "user_records"))
    encoded = UG.encode_groups(groups).select("group_id", F.octet_length("value").alias("bytes"))
    sizes = UG.encoded_sizes(groups).join(encoded, "group_id")
    assert sizes.where(F.col("bytes") != F.col("value_bytes")).count() == 0
    assert sizes.count() == groups.select("group_id").distinct().count()
