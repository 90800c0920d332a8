"""Continuous bulk import: ``key|value`` text files arriving under ``import/<topic>/``.

Each new file is read whole, split into lines and loaded like the batch
import (:mod:`changefold.sources.text_import`).  Record numbers continue per
topic across micro-batches: every micro-batch writes its accepted lines, its
rejected lines and the per-topic line counts reached so far into folders
named after the batch id, overwriting only that batch's folders, so a
micro-batch retried after a failure leaves one copy.  The file source's
checkpoint keeps a file from ever being loaded twice, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefold.sources.logs import path_exists
from changefold.sources.text_import import IMPORT_COLUMNS, split_lines


def _load_batch(spark: SparkSession, out_dir: str, files: DataFrame, batch_id: int) -> None:
    lines = files.select(
        F.regexp_extract("path", r"(import/[^/]+/[^/]+)$", 1).alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("_i", "line"),
    ).select("file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")
    accepted, rejected = split_lines(lines)
    prev = f"{out_dir}/counts/batch_id={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, prev):
        offsets = spark.read.parquet(prev)
    else:
        offsets = spark.createDataFrame([], "topic string, records bigint")
    accepted = accepted.join(offsets.withColumnRenamed("records", "_base"), "topic", "left").select(
        "topic", (F.col("seq") + F.coalesce("_base", F.lit(0))).alias("seq"), "key", "value", "file_name", "line_no"
    )
    accepted.write.mode("overwrite").parquet(f"{out_dir}/logs/batch_id={batch_id}")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch_id={batch_id}")
    # Counted in what was just written, so the text is not split and numbered again.
    written = spark.read.schema(accepted.schema).parquet(f"{out_dir}/logs/batch_id={batch_id}")
    reached = written.groupBy("topic").agg(F.max("seq").alias("records"))
    reached = reached.unionByName(offsets).groupBy("topic").agg(F.max("records").alias("records"))
    reached.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")


def import_keyed_text(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Load text files arriving below ``landing_dir/import/<topic>/`` into per-topic logs."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(f"{landing_dir}/import/*/*").select(F.col("_metadata.file_path").alias("path"), "value")
    writer = files.writeStream.foreachBatch(lambda df, bid: _load_batch(spark, out_dir, df, bid)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def imported(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records loaded so far: topic, seq, key, value, file_name, line_no."""
    return spark.read.parquet(f"{out_dir}/logs").select(*IMPORT_COLUMNS)
