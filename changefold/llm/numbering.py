"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def buckets_for(rows: int) -> int:
    """How many buckets keep each near ``ROWS_PER_BUCKET`` rows, were all rows in one group."""
    return rows // ROWS_PER_BUCKET + 1


def hashed(columns: list[str], buckets: int) -> Column:
    """A bucket from 0 to ``buckets`` - 1 by the hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def numbered(df: DataFrame, group: str, order: list[str], name: str, bucket: Column) -> DataFrame:
    """``df`` with a long column ``name`` counting the rows of each ``group`` from 0 without gaps.

    Rows are numbered by ``bucket``, then by ``order``.  Each bucket starts where
    the one before it ended, so no task holds a whole group.  ``order`` must tell
    apart any two rows that differ.  ``df`` is read twice; give a stored table.
    """
    dealt = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        dealt.withColumn("_within", within)
        .join(starts, [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_bucket", "_within", "_start")
    )
