"""Merging slices of a user log: any split, any order, repeats change nothing."""

import json
from datetime import datetime

from changefold.operators import merge as MG
from changefold.workspace import run_folder

T = datetime(2026, 3, 1)


def test_slices_in_any_order_equal_one_merge(spark):
    # Made-up user records: an update, a delete, a late older record, an invalid value.
    def rec(seq, key, value):
        return (seq, 0, T, key, value)

    rows = [
        rec(1, "u1", json.dumps({"id": "u1", "name": "A"})),
        rec(2, "u2", json.dumps({"id": "u2", "name": "B"})),
        rec(3, "u1", json.dumps({"id": "u1", "name": "A2"})),
        rec(4, "u2", None),
        rec(5, "u3", "{bad"),
        rec(6, "u3", json.dumps({"id": "u3", "name": "C"})),
    ]
    schema = "seq bigint, source_partition int, ts timestamp, key string, value string"
    log = spark.createDataFrame(rows, schema)
    whole = run_folder(spark, "merge-whole")
    MG.merge_slice(spark, whole, log)
    pieces = run_folder(spark, "merge-pieces")
    for seqs in ([6, 4], [3], [1, 2, 5], [3], [1, 2, 5]):
        MG.merge_slice(spark, pieces, log.where(log.seq.isin(seqs)))
    expected = sorted(tuple(r) for r in MG.live_users_table(spark, whole).collect())
    assert expected == [("u1", "u1", "A2", 3), ("u3", "u3", "C", 6)]
    assert sorted(tuple(r) for r in MG.live_users_table(spark, pieces).collect()) == expected
