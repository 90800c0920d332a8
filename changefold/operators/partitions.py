"""One common order for logs whose partitions each have only an order of their own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.operators.ordering import SeqBuckets, max_before
from changefold.workspace import run_folder

RECORD = ["log", "source_partition", "seq", "ts", "key", "value"]


def common_order(logs: dict[str, DataFrame], buckets: SeqBuckets | None = None) -> DataFrame:
    """position, log, source_partition, seq, ts, key, value of all records of ``logs``; copies count once.

    ``seq`` orders the records of one partition only.  A record's time is the
    latest ``ts`` of its partition so far, so the common order by time never turns
    a partition's own order around, however far its timestamps go back.

    Sorted ranges are numbered on their own, each after the counts of those
    before it, so no task sees a whole log.
    """
    named = [log.withColumn("log", F.lit(name)).select(RECORD) for name, log in logs.items()]
    rows = reduce(DataFrame.unionByName, named).dropDuplicates(["log", "source_partition", "seq"])
    rows = max_before(rows, ["log", "source_partition"], "seq", "ts", "_earlier", buckets)
    order = ["_time", "log", "source_partition", "seq"]
    rows = rows.withColumn("_time", F.greatest("ts", "_earlier")).drop("_earlier")

    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that each record stays in its range whatever is computed again later.
    path = run_folder(spark, "common_order")
    rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row for each range.
    numbered = rows.withColumn("_within", within).join(F.broadcast(starts), "_range")
    return numbered.select((F.col("_start") + F.col("_within")).alias("position"), *RECORD)
