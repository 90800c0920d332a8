"""The generic forms of the operators, driven by callbacks, on small made-up logs."""

from datetime import datetime

from pyspark.sql import functions as F

from changefold.operators import aggregates as AG
from changefold.operators import flatmap as FM

TS = datetime(2026, 3, 1)


def test_generic_expand_matches_membership_flat_map(spark):
    # Made-up groups: repeats, a removal, an empty list, a delete, a delete with nothing stored.
    lists = spark.createDataFrame(
        [
            ("g1", 1, ["u1", "u1", "u2"]),
            ("g1", 2, ["u2", None]),
            ("g2", 3, ["u3"]),
            ("g1", 4, []),
            ("g1", 5, None),
            ("g2", 6, None),
            ("g9", 7, None),
            ("g2", 8, ["u4", "u3"]),
        ],
        "key string, seq bigint, ids array<string>",
    ).withColumn("ts", F.lit(TS))
    generic = FM.retracting_expand(lists.withColumnRenamed("ids", "value"), FM.membership_children)
    special = FM.retracting_flat_map(FM.list_transitions(lists))
    got = sorted((tuple(r) for r in generic.select("key", "value", "seq", "pos").collect()), key=repr)
    want = sorted((tuple(r) for r in special.select("user_id", "group_id", "seq", "pos").collect()), key=repr)
    assert got == want
    assert ("u1", None, 2, 1) in got and ("u2", None, 5, 0) not in got


def test_rekey_with_key_selector_and_aggregate_finisher(spark):
    # Made-up users keyed by a team code inside the name.
    recs = spark.createDataFrame(
        [("k1", 1, ("a", "t1:A", None)), ("k2", 2, ("b", "t1:B", None)), ("k1", 3, ("a", "t2:A", None)),
         ("k2", 4, None)],
        "key string, seq bigint, user struct<id:string,name:string,group:string>",
    )
    changes = AG.rekey_by_group(recs, group_of=lambda u: F.split(u.getField("name"), ":")[0])
    sizes = AG.retracting_aggregate(changes, finish=lambda m: F.coalesce(F.size(m), F.lit(0)))
    got = sorted((r.group_id, r.seq, r.pos, r.members) for r in sizes.collect())
    assert got == [("t1", 1, 1, 1), ("t1", 2, 1, 2), ("t1", 3, 0, 1), ("t1", 4, 0, 0), ("t2", 3, 1, 1)]
