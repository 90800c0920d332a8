"""Single member changes rebuild every published list; full lists shorten the way there."""

import json
from collections import Counter

from changefold.operators import deltas
from changefold.plans import jobs
from tests import model as M
from tests.test_against_model import rows, same, tables  # noqa: F401


def test_changes_give_every_list(spark, tables):  # noqa: F811
    lists = {(r.seq, r.pos): (r.group_id, r.value) for r in jobs.user_groups_changelog(spark, tables).collect()}
    changes = sorted(jobs.publish_group_deltas(spark, tables).collect(), key=lambda r: (r.seq, r.pos))
    assert len(changes) == len(lists) and {r.change for r in changes} == {"upsert", "delete"}
    state = {}
    for r in changes:
        members = state.setdefault(r.group_id, {})
        members.pop(r.user_key, None)
        if r.change == "upsert":
            members[r.user_key] = {"id": r.user_id, "name": r.name, "group": r.group_id}
        else:
            assert (r.user_id, r.name) == (None, None)
        group, value = lists[r.seq, r.pos]
        assert (group, json.loads(value or "[]")) == (r.group_id, list(members.values()))


def test_groups_come_back_from_lists_and_later_changes(spark, small, tmp_path):
    out = str(tmp_path)
    appended = jobs.publish_group_deltas(spark, small, out).count()
    changes, lists = spark.read.parquet(f"{out}/changes"), spark.read.parquet(f"{out}/lists")
    same(rows(deltas.groups_at(changes, lists)), rows(jobs.user_groups_snapshot(spark, small)))
    seqs = sorted(r["seq"] for r in M.load(small, "user_lists"))
    for seq in (seqs[len(seqs) // 3], seqs[-2]):
        expected = rows(jobs.user_groups_as_of(spark, small, seq))
        same(rows(deltas.groups_at(changes, lists, seq)), expected)
        # Without any full list, and with everything appended twice.
        same(rows(deltas.groups_at(changes, lists.limit(0), seq)), expected)
        same(rows(deltas.groups_at(changes.union(changes), lists.union(lists), seq)), expected)
    assert jobs.publish_group_deltas(spark, small, out).count() == 0
    assert spark.read.parquet(f"{out}/changes").count() == appended == changes.count()


def test_full_lists_grow_with_the_changes(spark):
    """One group that 3,000 users join: whole lists would hold 4.5 million entries."""
    joined = spark.range(3000).selectExpr(
        "'g' group_id", "string(id) member_key", "id seq", "1 pos", "'add' kind", "string(id) user_id", "'n' name"
    )
    found = deltas.full_lists(joined, least_changes=10)
    sizes = Counter(r.as_of_seq for r in found.select("as_of_seq").collect())
    assert all(size == seq + 1 for seq, size in sizes.items())
    assert 2999 in sizes and len(sizes) > 5 and sum(sizes.values()) < 4 * 3000
