"""Membership history, causes of lost members and load previews, against the sequential model."""

import pytest

from changefold.plans import history, jobs
from tests import model as M
from tests.test_against_model import rows, same, tables  # noqa: F401


def memberships(lists, users):
    """(seq, user, membership) after each record that touches a user, in order."""
    events = [(s, p, u, "group", g) for u, g, s, p, _ts in M.retracting_flat_map(lists)]
    events += [(r["seq"], 0, r["key"], "user", user) for r, user in M.applied(users, M.decode_user)]
    group, live = {}, {}
    for seq, _pos, key, side, value in sorted(events, key=lambda e: e[:2]):
        (group if side == "group" else live)[key] = value
        member = None
        if group.get(key) is not None and live.get(key) is not None:
            member = (group[key], live[key][0], live[key][1])
        yield seq, key, member


def stretches(lists, users):
    after = {}
    for seq, key, member in memberships(lists, users):
        after.setdefault(key, {})[seq] = member
    for key, states in after.items():
        begin, current = None, None
        for seq, member in states.items():
            if member != current:
                if current is not None:
                    yield (key, begin, seq, *current)
                begin, current = seq, member
        if current is not None:
            yield (key, begin, None, *current)


def test_history(spark, tables):  # noqa: F811
    found = jobs.user_groups_history(spark, tables)
    assert found.columns == history.HISTORY_COLUMNS
    same(rows(found), list(stretches(M.load(tables, "user_lists"), M.load(tables, "user_records"))))


def test_history_agrees_with_the_groups_at_several_points(spark, odd):
    found = jobs.user_groups_history(spark, odd).cache()
    seqs = sorted({r["seq"] for r in M.load(odd, "user_lists")})
    for seq in (seqs[0], seqs[len(seqs) // 3], seqs[-1]):
        groups = jobs.user_groups_as_of(spark, odd, seq)
        at = history.members_at(found, seq)
        same(rows(at), rows(groups, at.columns))


def test_causes_of_lost_members(spark, tables):  # noqa: F811
    lists = M.load(tables, "user_lists")
    applied = [(r, ids) for r, ids in M.applied(lists, M.decode_list)]
    latest, records, previous = {}, [], {}
    for r, ids in sorted(applied, key=lambda a: a[0]["seq"]):
        now = {i for i in ids or [] if i is not None}
        records.append((r, now, previous.get(r["key"], set()) - now))
        previous[r["key"]] = now
        latest[r["key"]] = r
    expected = []
    for group, user, _current in rows(jobs.lost_members(spark, tables), ["group_id", "user_key", "current_group"]):
        listing = latest[group]
        r, now, _ = next(x for x in records if x[0]["seq"] > listing["seq"] and (user in x[1] or user in x[2]))
        cause = "moved" if user in now else "removed"
        expected.append((group, user, r["seq"], r["key"], cause, r["source_partition"] == listing["source_partition"]))
    assert expected
    same(rows(jobs.trace_lost_members(spark, tables)), expected)


def test_preview_equals_the_groups_before_and_after_the_load(spark, tables):  # noqa: F811
    lists, users = M.load(tables, "user_lists"), M.load(tables, "user_records")
    last = max(r["seq"] for r in lists + users)
    loaded = {"user-lists": [], "users": []}
    for topic, seq, key, value, _file, _line in M.import_keyed_text(M.load(tables, "keyed_lines")):
        # Users come after lists here, which must not matter.
        seq += last if topic == "user-lists" else 10 * last
        loaded[topic].append({"seq": seq, "source_partition": 0, "ts": None, "key": key, "value": value})

    def pairs(more_lists, more_users):
        return {(g, k) for g, _p, k, _i, _n in M.snapshot(lists + more_lists, users + more_users)}

    before, after = pairs([], []), pairs(loaded["user-lists"], loaded["users"])
    expected = [(*p, "left") for p in before - after] + [(*p, "joined") for p in after - before]
    assert {c for _, _, c in expected} == {"left", "joined"}
    same(rows(jobs.preview_import(spark, tables)), expected)


@pytest.mark.parametrize("value", ["", "not json"])
def test_preview_ignores_invalid_values(spark, odd, value):
    from changefold.sources.logs import load_table

    lists, users = load_table(spark, odd, "user_lists"), load_table(spark, odd, "user_records")
    bad = spark.createDataFrame([("grp0000000001", 10**15, value)], "key string, seq long, value string")
    assert history.load_preview(lists, users, bad, bad).count() == 0
