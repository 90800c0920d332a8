"""Erase users from stored logs: from their own records, membership lists and published groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.json_codec import encode_members
from changefold.operators.records import decode_group_lists, decode_id_lists, decode_users, valid_users
from changefold.workspace import cut_lineage

USER_KEYED_LOGS = ("user_records", "group_assignments", "grouped_users")


def deleted_users(user_records: DataFrame) -> DataFrame:
    """``user_id`` of every key whose latest applicable record is a delete."""
    latest = valid_users(user_records).groupBy("key").agg(F.max_by(F.col("user").isNull(), "seq").alias("gone"))
    return latest.where("gone").select(F.col("key").alias("user_id"))


def _without(items: Column, places: Column) -> Column:
    """``items`` without those at ``places``, in time linear in the list."""
    all_places = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.size(items) - 1))
    return F.transform(F.array_except(all_places, places), lambda i: F.get(items, i))


def _rewritten(log: DataFrame, erased: DataFrame, decode, items: str, id_of, encode) -> DataFrame:
    """seq, key, value of the records whose list names an erased user, without those users."""
    log = log.select("seq", "key", "value")
    entries = decode(log.where("value is not null")).select("seq", F.posexplode(F.transform(items, id_of)).alias("place", "user_id"))
    # Only the places of erased users are gathered by record, never all entries.
    found = entries.join(erased, "user_id").groupBy("seq").agg(F.collect_set("place").alias("places"))
    changed = decode(log.dropDuplicates(["seq"]).join(found, "seq"))
    return changed.select("seq", "key", encode(_without(F.col(items), F.col("places"))).alias("value"))


def records_to_erase(logs: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """log, seq, key, change, value: one row per record that must change.

    Records of an erased user with a value are ``dropped``, whatever the value;
    deletes stay.  Lists that name one are ``rewritten`` to ``value``.
    """
    erased = cut_lineage(erased, "erased_users")
    parts = []
    for name, log in logs.items():
        if name in USER_KEYED_LOGS:
            own = log.where("value is not null").join(erased, F.col("key") == F.col("user_id"), "left_semi")
            found, change = own.select("seq", "key", F.lit(None).cast("string").alias("value")).dropDuplicates(["seq"]), "dropped"
        elif name == "published_groups":
            found, change = _rewritten(log, erased, decode_group_lists, "members", lambda m: m["id"], encode_members), "rewritten"
        else:
            found, change = _rewritten(log, erased, decode_id_lists, "ids", lambda i: i, F.to_json), "rewritten"
        parts.append(found.select(F.lit(name).alias("log"), "seq", "key", F.lit(change).alias("change"), "value"))
    return reduce(DataFrame.unionByName, parts)


def erase_records(log: DataFrame, changes: DataFrame) -> DataFrame:
    """``log`` with the ``changes`` of its records (seq, change, value) applied, redelivered copies included."""
    changes = changes.select("seq", "change", F.col("value").alias("_new"))
    value = F.when(F.col("change").isNull(), F.col("value")).otherwise(F.col("_new"))
    kept = log.join(changes, "seq", "left").where("change is null or change != 'dropped'").withColumn("value", value)
    return kept.select(*log.columns)


def unsearchable(logs: dict[str, DataFrame]) -> DataFrame:
    """log, seq, key of the records whose value can't be read, and so may still name an erased user."""
    decoders = {
        "user_lists": lambda log: decode_id_lists(log).where("reason is not null"),
        "published_groups": lambda log: decode_group_lists(log).where("not valid"),
        "user_records": lambda log: decode_users(log).where("reason is not null"),
        "grouped_users": lambda log: decode_users(log).where("reason is not null"),
    }
    found = [
        unreadable(logs[name].select("seq", "key", "value")).select(F.lit(name).alias("log"), "seq", "key")
        for name, unreadable in decoders.items()
    ]
    return reduce(DataFrame.unionByName, found).dropDuplicates(["log", "seq"])
