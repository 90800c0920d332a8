"""Groups published in parts hold the stored members, and come back whole only when complete."""

import json

import pytest

from changefold.operators.parts import put_together
from changefold.plans import jobs
from tests import model as M

LIMIT = 1500


def compact(members):
    return json.dumps(members, ensure_ascii=False, separators=(",", ":"))


def size(text):
    return len(text.encode())


@pytest.fixture(scope="module", params=["small", "odd"])
def stored(request, spark):
    folder = request.getfixturevalue(request.param)
    parts = jobs.publish_groups_in_parts(spark, folder, LIMIT).cache()
    return {r["seq"]: r for r in M.distinct(M.load(folder, "published_groups"))}, parts


def test_parts_hold_the_members_and_are_full(stored):
    records, parts = stored
    by_seq = {}
    for r in sorted(parts.collect(), key=lambda r: r.part):
        by_seq.setdefault(r.seq, []).append(r)
    assert max(map(len, by_seq.values())) > 5
    for seq, record in records.items():
        found, value = by_seq.get(seq, []), record["value"]
        assert [(r.part, r.parts) for r in found] == [(n, len(found)) for n in range(1, len(found) + 1)]
        if value is None or size(value) <= LIMIT:
            assert [r.value for r in found] == [value]
            continue
        members = [json.loads(r.value) for r in found]
        if found:
            assert [m for part in members for m in part] == [
                {name: m.get(name) for name in ("id", "name", "group")} for m in json.loads(value)
            ]
        for part, following in zip(members, members[1:], strict=False):
            assert size(compact(part)) <= LIMIT or len(part) == 1
            assert size(compact(part + following[:1])) > LIMIT


def test_records_with_missing_parts_are_passed_over(stored):
    records, parts = stored
    whole = {r.seq: r.value for r in put_together(parts.unionByName(parts)).collect()}
    assert set(whole) == {r.seq for r in parts.select("seq").collect()}
    cut = [s for s, v in whole.items() if records[s]["value"] is not None and size(records[s]["value"]) > LIMIT]
    assert cut and all(len(json.loads(whole[s])) == len(json.loads(records[s]["value"])) for s in cut)
    left = {r.seq for r in put_together(parts.where("part != 2")).collect()}
    assert left == {r.seq for r in parts.where("parts = 1").select("seq").collect()}
