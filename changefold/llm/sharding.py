"""Deal documents to shards so that linked ones stay together and shards stay even.

Balanced label propagation: every linked document starts in a shard by hash.
In each round a group of linked documents looks where most of its members are,
and the others move there as far as the shards' quotas allow.  At last every
shard gets its exact number of rows: what exceeds a quota goes to the free
places of other shards, documents without links first.

Documents are linked if they share a link value (here: the same text).  The
rounds work on counts by link value, first shard and current shard, so neither
pairs of documents nor the members of a large group are ever brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.llm.columns import stored
from changefold.llm.numbering import buckets_for, hashed, numbered

ROUNDS = 4


def _quotas(df: DataFrame, rows: int, shards: int) -> DataFrame:
    """``(shard, quota)``: the row counts that differ by one at most and add up to ``rows``."""
    numbers = df.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    return numbers.withColumn("quota", F.lit(rows // shards) + (F.col("shard") < rows % shards).cast("long"))


def propagate(cells: DataFrame, quotas: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Move ``cells`` ``(link, origin, shard, rows)`` towards their links' most common shards.

    A move that would overfill a shard waits: each shard admits the share of its
    applicants that fits, chosen by hash, and next round's majorities follow.
    """
    for turn in range(rounds):
        by_shard = cells.groupBy("link", "shard").agg(F.sum("rows").alias("here"))
        target = by_shard.groupBy("link").agg(
            F.max_by("shard", F.struct("here", F.xxhash64("link", "shard"))).alias("target")
        )
        aimed = cells.join(target, "link")
        loads = aimed.groupBy(F.col("shard")).agg(F.sum("rows").alias("load"))
        leaving = aimed.where("shard != target")
        wanted = leaving.groupBy(F.col("target").alias("shard")).agg(F.sum("rows").alias("wanted"))
        admitted = (
            quotas.join(loads, "shard", "left")
            .join(wanted, "shard", "left")
            .select(
                F.col("shard").alias("target"),
                F.greatest(F.lit(0.0), (F.col("quota") - F.coalesce("load", F.lit(0))) / F.col("wanted")).alias("share"),
            )
        )
        luck = F.pmod(F.xxhash64("link", "target", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        cells = stored(
            aimed.join(admitted, "target").select(
                "link",
                "origin",
                F.when(luck < F.coalesce("share", F.lit(0.0)), F.col("target")).otherwise(F.col("shard")).alias("shard"),
                "rows",
            ),
            "shard-cells",
        )
    return cells


def deal(docs: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Needs a column ``link``; the rows may repeat and any column may be null.
    Earlier columns of these names are replaced.  Shard sizes differ by one row at most.  ``docs`` is read several times; give
    a stored table of small rows.  An empty table stays empty.
    """
    rows = docs.count()
    quotas = _quotas(docs, rows, shards)
    # Whole rows in one column, so that no name of theirs meets one used here.
    given = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    docs, columns = docs.select("link", F.struct(*given).alias("row")), ["row"]
    placed = docs.withColumn("origin", F.pmod(F.xxhash64(*columns), F.lit(shards)).cast("int"))
    # Null links hold no group together; groups of one have no one to follow.
    cells = placed.where("link is not null").groupBy("link", "origin").agg(F.count("*").alias("rows"))
    linked = cells.groupBy("link").agg(F.sum("rows").alias("members")).where("members > 1").select("link")
    start = stored(cells.join(linked, "link").withColumn("shard", F.col("origin")), "shard-cells")
    settled = propagate(start, quotas, rounds).select("link", "origin", F.col("shard").alias("moved_to"))
    placed = stored(
        placed.join(settled, ["link", "origin"], "left")
        .withColumn("shard", F.coalesce("moved_to", "origin"))
        .withColumn("is_linked", F.col("moved_to").isNotNull().cast("int"))
        .drop("moved_to"),
        "shard-members",
    )

    buckets = buckets_for(rows)
    spread = hashed(columns, buckets)
    linked_first = F.when(F.col("is_linked") == 1, spread).otherwise(spread + buckets)
    ranked = stored(numbered(placed, "shard", columns, "slot", linked_first), "shard-ranks")
    # Places still free, as ranges of one sequence that the rows beyond a quota are counted along.
    taken = ranked.groupBy("shard").agg(F.count("*").alias("taken"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    free = (
        quotas.join(taken, "shard", "left")
        .withColumn("taken", F.coalesce("taken", F.lit(0)))
        .select("shard", "taken", F.greatest(F.lit(0), F.col("quota") - F.col("taken")).alias("places"))
        .withColumn("from_place", F.coalesce(F.sum("places").over(before), F.lit(0)))
        .where("places > 0")
    )
    with_quota = ranked.join(F.broadcast(quotas), "shard")  # one row per shard
    stay = with_quota.where("slot < quota").select(*columns, "shard", "slot")
    over = stored(with_quota.where("slot >= quota").select(*columns, F.lit(0).alias("all")), "shard-overflow")
    moved = (
        numbered(over, "all", columns, "place", spread)
        .join(F.broadcast(free), (F.col("place") >= F.col("from_place")) & (F.col("place") < F.col("from_place") + F.col("places")))
        .select(*columns, "shard", (F.col("taken") + F.col("place") - F.col("from_place")).alias("slot"))
    )
    return stay.unionByName(moved).select("row.*", "shard", "slot")
