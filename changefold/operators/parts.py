"""Group records above a size limit, cut into numbered parts that readers put together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.json_codec import encode_members, let
from changefold.operators.records import decode_group_lists


def _part_starts(members: Column, max_bytes: int) -> Column:
    """Index of each part's first member, every part taking as many members as fit."""
    # A part is '[', then each member with the comma or bracket after it.
    sizes = F.transform(members, lambda m: F.octet_length(encode_members(F.array(m))) - 1)

    def cut(sizes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            size = F.get(sizes, i)
            full = (i > 0) & (s["bytes"] + size > max_bytes)
            return F.struct(
                (F.when(full, F.lit(1)).otherwise(s["bytes"]) + size).alias("bytes"),
                F.when(full, F.concat(s["starts"], F.array(i))).otherwise(s["starts"]).alias("starts"),
            )

        start = F.struct(F.lit(1).alias("bytes"), F.array(F.lit(0)).alias("starts"))
        return F.aggregate(F.sequence(F.lit(0), F.size(sizes) - 1), start, step, lambda s: s["starts"])

    return let(sizes, cut)


def in_parts(published: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """(parts, rejected) of a group log (key, seq, value).

    parts: key, seq, part (from 1), parts, value.  Deletes and values within
    ``max_bytes`` are one part, unchanged.  Longer lists are cut between members; a
    member beyond the limit is a part alone.  rejected: key, seq, value of longer
    values that are no group list.
    """
    is_long = F.coalesce(F.octet_length("value") > max_bytes, F.lit(False))
    short = published.where(~is_long).select("key", "seq", F.lit(1).alias("part"), F.lit(1).alias("parts"), "value")
    long = decode_group_lists(published.where(is_long).select("key", "seq", "value"))

    def texts(members: Column) -> Column:
        def of(starts: Column) -> Column:
            def text(start: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), F.size(members))
                return encode_members(F.slice(members, start + 1, end - start))

            return F.transform(starts, text)

        return F.when(F.size(members) == 0, F.array(F.lit("[]"))).otherwise(let(_part_starts(members, max_bytes), of))

    cut = long.where("valid").select("key", "seq", texts(F.col("members")).alias("_texts"))
    cut = cut.select("key", "seq", F.size("_texts").alias("parts"), F.posexplode("_texts").alias("_i", "value"))
    parts = short.unionByName(cut.select("key", "seq", (F.col("_i") + 1).alias("part"), "parts", "value"))
    return parts, long.where("not valid").select("key", "seq", "value")


def put_together(parts: DataFrame) -> DataFrame:
    """key, seq, value of the records all of whose parts are there; repeated parts count once."""
    found = parts.groupBy("key", "seq", "parts").agg(F.array_sort(F.collect_set(F.struct("part", "value"))).alias("_p"))
    inner = F.transform("_p", lambda p: p["value"].substr(F.lit(2), F.length(p["value"]) - 2))
    joined = F.concat(F.lit("["), F.array_join(inner, ","), F.lit("]"))
    value = F.when(F.col("parts") == 1, F.get("_p", F.lit(0))["value"]).otherwise(joined)
    return found.where(F.size("_p") == F.col("parts")).select("key", "seq", value.alias("value"))
