"""The common order of partitioned logs, against a plain sort, and what it promises."""

from pyspark.sql import functions as F

from changefold.operators.partitions import common_order
from changefold.plans import jobs
from changefold.sources.logs import load_table
from tests import model as M
from tests.test_against_model import rows, tables  # noqa: F401

COLUMNS = ["position", "log", "source_partition", "seq", "ts", "key", "value"]


def test_order_equals_a_plain_sort(spark, tables):  # noqa: F811
    records = []
    for log in ("user_lists", "user_records"):
        latest = {}
        for r in sorted(M.distinct(M.load(tables, log)), key=lambda r: r["seq"]):
            part = r["source_partition"]
            latest[part] = max(latest.get(part, r["ts"]), r["ts"])
            records.append((latest[part], log, part, r["seq"], r["ts"], r["key"], r["value"]))
    records.sort(key=lambda r: r[:4])
    found = jobs.order_input_logs(spark, tables)
    assert found.columns == COLUMNS
    assert sorted(rows(found)) == [(n, *r[1:]) for n, r in enumerate(records, 1)]


def test_other_offsets_in_the_same_order_change_no_position(spark, odd):
    logs = {name: load_table(spark, odd, name) for name in ("user_lists", "user_records")}
    # Each partition gets numbers of its own.
    moved = {name: log.withColumn("seq", F.col("seq") * 3 + F.col("source_partition").cast("long") * 10**9) for name, log in logs.items()}
    some = ["position", "log", "source_partition", "ts", "key", "value"]
    assert rows(common_order(logs), some) == rows(common_order(moved), some)
