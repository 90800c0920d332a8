"""Keyed logs on storage: fixed schemas, reading, appending and exporting.

A keyed log is an append-only table of records ``(seq, source_partition, ts,
key, value)``: ``seq`` is the arrival order, ``value`` is the payload text and a
null value is a delete.  Logs written by a stream also carry ``batch_ts``, the
start of the micro-batch that wrote the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types every keyed log must have on read; no coercion is attempted.
LOG_FIELDS = {
    "seq": T.LongType(),
    "ts": T.TimestampType(),
    "key": T.StringType(),
    "value": T.StringType(),
}
OPTIONAL_FIELDS = {"source_partition": T.IntegerType(), "batch_ts": T.TimestampType()}

# The four logs the jobs consume, and the log an earlier deployment published.
INPUT_LOGS = ("user_lists", "user_records", "group_assignments", "grouped_users")
ALL_LOGS = INPUT_LOGS + ("published_groups",)

CHANGELOG_COLUMNS = ["key", "value", "seq", "pos", "ts"]


class LogSchemaError(ValueError):
    """A stored log's columns do not match the keyed-log schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_log_schema(df: DataFrame, where: str = "log") -> DataFrame:
    """Fail unless ``df`` has the keyed-log columns with exactly their types."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in {**LOG_FIELDS}.items():
        if name not in found:
            problems.append(f"missing column {name}")
        elif found[name] != dtype:
            problems.append(f"column {name} is {found[name].simpleString()}, expected {dtype.simpleString()}")
    for name, dtype in OPTIONAL_FIELDS.items():
        if name in found and found[name] != dtype:
            problems.append(f"column {name} is {found[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise LogSchemaError(f"{where}: " + "; ".join(problems))
    return df


def load_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored keyed log as it is, after checking its schema."""
    return check_log_schema(spark.read.parquet(path), path)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the named tables of a data set folder."""
    path = table_path(tables_dir, name)
    df = spark.read.parquet(path)
    if name in ALL_LOGS:
        check_log_schema(df, path)
    return df


def as_changelog(log: DataFrame) -> DataFrame:
    """The common change-log form: key, value, seq, pos = 0, ts; nothing dropped."""
    return log.select("key", "value", "seq", F.lit(0).cast("int").alias("pos"), "ts")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed log from its start into the change-log form, rows kept as stored."""
    return as_changelog(load_log(spark, path))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: redelivered copies (equal ``seq``) count once."""
    return log.dropDuplicates(["seq"])


def value_bytes(value: Column) -> Column:
    """UTF-8 length of a value in bytes; null for a delete."""
    return F.octet_length(value).cast("bigint")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath)


def write_log(log: DataFrame, path: str) -> None:
    """Append records, deletes as null values, to an append-only log folder."""
    log.write.mode("append").parquet(path)


def log_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read a folder of log files as a stream, one or more files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
