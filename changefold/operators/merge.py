"""Upserting slices of a user log into a current-users table.

The table keeps one row per key ever seen: the latest applicable record's
seq and decoded user, with ``user`` null when that record was a delete.
Keeping deletes as rows is what lets a slice that arrives late, or a slice
applied twice, change nothing: a record only wins over the table's row when
its seq is larger.  Each merge writes a new version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.records import valid_users
from changefold.operators.tables import latest_by_key
from changefold.sources.logs import path_exists

TABLE_SCHEMA = "key string, seq bigint, user struct<id:string,name:string,group:string>"


def merged(current: DataFrame, slice_log: DataFrame) -> DataFrame:
    """The table after applying one slice of the log: key, seq, user (null = deleted)."""
    incoming = valid_users(slice_log).select("key", "seq", "user")
    return latest_by_key(current.unionByName(incoming), ["user"])


def merge_slice(spark: SparkSession, table_dir: str, slice_log: DataFrame) -> str:
    """Apply ``slice_log`` to the table in ``table_dir``; return the new version's folder.

    Versions are folders ``v=<n>`` below ``table_dir``; the highest is current.
    """
    version = current_version(spark, table_dir)
    if version is None:
        current = spark.createDataFrame([], TABLE_SCHEMA)
        nxt = 0
    else:
        current = spark.read.parquet(f"{table_dir}/v={version}")
        nxt = version + 1
    out = f"{table_dir}/v={nxt}"
    merged(current, slice_log).write.parquet(out)
    return out


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest version folder below ``table_dir``, or None."""
    if not path_exists(spark, table_dir):
        return None
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    versions = [
        int(st.getPath().getName()[2:])
        for st in fs.listStatus(path)
        if st.isDirectory() and st.getPath().getName().startswith("v=")
        and path_exists(spark, f"{table_dir}/{st.getPath().getName()}/_SUCCESS")
    ]
    return max(versions) if versions else None


def live_users_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """user_key, user_id, name, seq of the live keys of the current version."""
    version = current_version(spark, table_dir)
    table = spark.read.parquet(f"{table_dir}/v={version}")
    return table.where(F.col("user").isNotNull()).select(
        F.col("key").alias("user_key"), F.col("user.id").alias("user_id"), F.col("user.name").alias("name"), "seq"
    )
