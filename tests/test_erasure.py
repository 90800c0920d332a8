"""Deleted users leave every stored log, and nothing else changes."""

import json

from changefold.plans import jobs
from tests import model as M
from tests.test_against_model import rows, same, tables  # noqa: F401

OWN_LOGS = ("user_records", "group_assignments", "grouped_users")


def compact(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def group_members(value):
    """Members of a published group value, or None if it is invalid."""
    ok, doc = M.parse_doc(value)
    if not ok or not isinstance(doc, list) or any(not isinstance(m, dict) or M.user_reason(json.dumps(m)) for m in doc):
        return None
    return [{f: m.get(f) for f in ("id", "name", "group")} for m in doc]


def expected_changes(logs):
    last = {r["key"]: user for r, user in M.applied(logs["user_records"], M.decode_user)}
    erased = {key for key, user in last.items() if user is None}
    for name, log in logs.items():
        for r in M.distinct(log):
            if r["value"] is None:
                continue
            if name in OWN_LOGS:
                if r["key"] in erased:
                    yield name, r["seq"], r["key"], "dropped", None
                continue
            if name == "user_lists":
                items = M.decode_list(r["value"])[1]
                kept = [i for i in items or [] if i not in erased]
            else:
                items = group_members(r["value"])
                kept = [m for m in items or [] if m["id"] not in erased]
            if items and len(kept) < len(items):
                yield name, r["seq"], r["key"], "rewritten", kept


def test_erased_records(spark, tables, tmp_path):  # noqa: F811
    out = str(tmp_path / "cleaned")
    names = ("user_lists", *OWN_LOGS, "published_groups")
    logs = {name: M.load(tables, name) for name in names}
    expected = list(expected_changes(logs))
    found = [tuple(r) for r in jobs.erase_deleted_users(spark, tables, out).collect()]
    same([(*r[:4], r[4] and json.loads(r[4])) for r in found], expected)
    assert {(r[0], r[3]) for r in found} >= {("user_lists", "rewritten"), ("user_records", "dropped")}
    assert all(r[4] == compact(json.loads(r[4])) for r in found if r[0] == "user_lists")

    changed = {r[:2] for r in found}
    for name in names:
        before, after = logs[name], M.load(out, name)
        untouched = [tuple(r.values()) for r in before if (name, r["seq"]) not in changed]
        same([tuple(r.values()) for r in after if (name, r["seq"]) not in changed], untouched)
        dropped = {r[1] for r in found if r[0] == name and r[3] == "dropped"}
        assert len(after) == sum(r["seq"] not in dropped for r in before)

    same(rows(jobs.user_groups_snapshot(spark, out)), rows(jobs.user_groups_snapshot(spark, tables)))
    assert jobs.erase_deleted_users(spark, out).count() == 0
