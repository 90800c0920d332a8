"""Work on each different text once, however many rows hold it, and bring the results back to the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.near_duplicates import text_key

#: Texts that hold more than one row in this many are joined by broadcast; there are fewer of them than this.
OFTEN = 1000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``(text_key, text, copies)`` for each different ``text`` of ``docs``; null counts as the empty text."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(text_key(F.col("text")).alias("text_key"), "text", "copies")


def to_documents(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with the columns that ``texts`` has for its text.

    ``texts`` is a stored table with ``text_key`` and ``copies``.  A text that
    holds a large share of the rows would bring them all to one task, so such
    texts go to the rows instead.
    """
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    total = texts.agg(F.sum("copies")).head()[0] or 0
    often = F.col("copies") * OFTEN > total
    hot = F.broadcast(texts.where(often))
    others = rows.join(hot.select("text_key"), "text_key", "left_anti").join(texts.where(~often), "text_key")
    return rows.join(hot, "text_key").unionByName(others).drop("text_key", "copies")
