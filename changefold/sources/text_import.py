"""Bulk import of ``key|value`` text lines into keyed logs.

Lines come from text files under ``import/<topic>/``.  A line with a ``|`` is
a record: the key is the text before the first ``|`` and the value all text
after it, both kept exactly (spaces and a trailing carriage return stay;
``k|`` gives the empty value, never a delete).  Lines without ``|`` -- empty
lines included -- are rejected with their file name and line number.

Records of a topic are numbered 1, 2, ... in (file name, line number) order.
The numbering never sends a whole topic to one task: lines are numbered
within their file, and each file's offset is the running count of accepted
lines in the topic's earlier files, computed over one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IMPORT_COLUMNS = ["topic", "seq", "key", "value", "file_name", "line_no"]


def topic_of(file_name_col: str = "file_name"):
    return F.regexp_extract(F.col(file_name_col), r"(?:^|/)import/([^/]+)/", 1)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) from rows file_name, line_no, line.

    accepted: topic, seq, key, value, file_name, line_no.
    rejected: file_name, line_no, line.
    """
    has_bar = F.instr(F.col("line"), "|") > 0
    rejected = lines.where(~has_bar | F.col("line").isNull()).select("file_name", "line_no", "line")
    ok = lines.where(has_bar).select(
        topic_of().alias("topic"),
        "file_name",
        "line_no",
        F.substring_index(F.col("line"), "|", 1).alias("key"),
        F.expr("substr(line, instr(line, '|') + 1)").alias("value"),
    )
    local = Window.partitionBy("topic", "file_name").orderBy("line_no")
    ok = ok.withColumn("_n", F.row_number().over(local))
    per_file = ok.groupBy("topic", "file_name").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("topic").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("topic", "file_name", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_off"))
    accepted = ok.join(offsets, ["topic", "file_name"], "inner").select(
        "topic", (F.col("_off") + F.col("_n")).cast("bigint").alias("seq"), "key", "value", "file_name", "line_no"
    )
    return accepted, rejected


def read_text_lines(spark, path: str) -> DataFrame:
    """file_name, line_no, line from text files below ``path`` (one row per line).

    Lines are numbered within each file from the file's own row order, which
    Spark's text reader keeps when a file is read as one split.
    """
    raw = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("_text"))
    )
    parts = raw.select("file_name", F.posexplode(F.split(F.col("_text"), "\n")).alias("_i", "line"))
    return parts.select("file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")
