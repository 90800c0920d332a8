"""Expanding parent records into child records, with retractions.

A membership-list log maps a group key to the full list of its user ids.  The
retracting flat-map turns each list into one ``(user, group)`` record per
listed id and remembers, per group, the list it last stored: ids that drop off
the list get a delete, and a deleted group deletes every id it had stored.

In batch form "the list a group last stored" is the previous applied record of
the same group key, found with a (skew-balanced) window; everything after that
is per-row array work: ``array_except`` for removals, ``posexplode`` to emit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.operators.ordering import SeqBuckets, arrival_order, previous_row


def _non_null(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def list_transitions(valid_lists: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Pair each applied list record with the list its group had stored before.

    Input: key, seq, ts, ids (null for a delete) -- applied records only.
    Adds ``new`` (non-null ids of this record, null for a delete) and
    ``stored`` (non-null ids of the group's previous applied list; null when
    there is none or the group was deleted).  Copies (equal ``seq``) count once.
    """
    df = previous_row(valid_lists, ["key"], arrival_order(valid_lists, "seq"), ["seq", "ids"], "prev", buckets)
    df = df.where(F.col("prev").isNull() | (F.col("prev.seq") != F.col("seq")))
    return df.withColumn("new", _non_null(F.col("ids"))).withColumn("stored", _non_null(F.col("prev.ids"))).drop("prev")


def retracting_flat_map(transitions: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """user_id, group_id, seq, pos, ts: the records each list record emits.

    A list emits one row per non-null element in list order (repeats and
    unchanged members included), then a delete (null group_id) per distinct
    stored id missing from the new list, in stored order.  A group delete
    emits one delete per stored element, repeats included.  Every output row
    carries the input record's ``seq`` and ``ts`` (and ``carry`` columns);
    ``pos`` numbers them from 0.
    """
    carry = carry or []
    empty = F.array().cast("array<string>")
    stored = F.coalesce(F.col("stored"), empty)
    adds = F.transform(F.col("new"), lambda x: F.struct(x.alias("user_id"), F.col("key").alias("group_id")))
    gone = F.transform(
        F.array_except(stored, F.col("new")),
        lambda x: F.struct(x.alias("user_id"), F.lit(None).cast("string").alias("group_id")),
    )
    cascade = F.transform(stored, lambda x: F.struct(x.alias("user_id"), F.lit(None).cast("string").alias("group_id")))
    out = F.when(F.col("new").isNull(), cascade).otherwise(F.concat(adds, gone))
    return transitions.select("seq", "ts", *carry, F.posexplode(out).alias("pos", "r")).select(
        F.col("r.user_id").alias("user_id"),
        F.col("r.group_id").alias("group_id"),
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "ts",
        *carry,
    )


def retracting_expand(
    records: DataFrame,
    expand,
    buckets: SeqBuckets | None = None,
) -> DataFrame:
    """Generic retracting flat-map: key, value, seq, pos, ts of the records emitted.

    ``records``: key, seq, ts, value -- applied records, value null for a
    delete.  ``expand(key, value)`` returns an ``array<struct<key, value>>``
    Column of the child records one parent record produces (a built-in
    expression, or an array-returning UDF).  Each parent record emits all its
    children (repeats included), then a delete for each distinct child key
    its previous record produced that this one does not; a parent delete
    emits a delete per child its previous record produced.  ``pos`` numbers
    the rows of one parent record.
    """
    out = expand(F.col("key"), F.col("value"))
    df = records.withColumn("_children", F.when(F.col("value").isNotNull(), out))
    df = previous_row(df, ["key"], ["seq"], ["seq", "_children"], "_prev", buckets)
    df = df.where(F.col("_prev").isNull() | (F.col("_prev.seq") != F.col("seq")))
    value_type = df.schema["_children"].dataType.elementType["value"].dataType
    prev_keys = F.transform(F.coalesce(F.col("_prev._children"), F.array()), lambda c: c.getField("key"))
    cur_keys = F.transform(F.coalesce(F.col("_children"), F.array()), lambda c: c.getField("key"))

    def tombstone(k):
        return F.struct(k.alias("key"), F.lit(None).cast(value_type).alias("value"))

    gone = F.transform(F.array_except(prev_keys, cur_keys), tombstone)
    cascade = F.transform(prev_keys, tombstone)
    rows = F.when(F.col("value").isNull(), cascade).otherwise(F.concat(F.col("_children"), gone))
    return df.select("seq", "ts", F.posexplode(rows).alias("pos", "r")).select(
        F.col("r.key").alias("key"), F.col("r.value").alias("value"), "seq", F.col("pos").cast("int").alias("pos"), "ts"
    )


def membership_children(group: Column, ids: Column) -> Column:
    """The expansion of a membership list: one (user, group) child per non-null id."""
    return F.transform(_non_null(ids), lambda x: F.struct(x.alias("key"), group.alias("value")))


def removed_keys(transitions: DataFrame) -> DataFrame:
    """group_id, seq, user_id: distinct stored ids a new list no longer holds."""
    df = transitions.where(F.col("new").isNotNull() & F.col("stored").isNotNull())
    return df.select(
        F.col("key").alias("group_id"), "seq", F.explode(F.array_except(F.col("stored"), F.col("new"))).alias("user_id")
    )


def cascade_delete(transitions: DataFrame) -> DataFrame:
    """group_id, seq, pos, user_id: one delete per stored element of a deleted group."""
    df = transitions.where(F.col("new").isNull() & F.col("stored").isNotNull())
    return df.select(F.col("key").alias("group_id"), "seq", F.posexplode("stored").alias("pos", "user_id")).select(
        "group_id", "seq", F.col("pos").cast("int").alias("pos"), "user_id"
    )


def association_flat_map(transitions: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """group_id, user_id, seq, present, ts: memberships keyed by (group, user), with ``carry`` columns of the record.

    A list sets ``present`` for each distinct id on it and clears it for each
    stored id no longer on it; a group delete clears all stored ids.  One
    group's records never touch another group's pairs.
    """
    empty = F.array().cast("array<string>")
    stored = F.array_distinct(F.coalesce(F.col("stored"), empty))
    new = F.array_distinct(F.coalesce(F.col("new"), empty))
    on = F.transform(new, lambda x: F.struct(x.alias("user_id"), F.lit(True).alias("present")))
    off = F.transform(F.array_except(stored, new), lambda x: F.struct(x.alias("user_id"), F.lit(False).alias("present")))
    carry = carry or []
    rows = transitions.select(F.col("key").alias("group_id"), "seq", "ts", *carry, F.explode(F.concat(on, off)).alias("r"))
    return rows.select("group_id", F.col("r.user_id").alias("user_id"), "seq", F.col("r.present").alias("present"), "ts", *carry)


def explode_members(valid_lists: DataFrame) -> DataFrame:
    """group_id, seq, pos, user_id: one row per non-null element of each list.

    ``pos`` is the element's index in the array, null elements counted.
    """
    df = valid_lists.where(F.col("ids").isNotNull())
    return (
        df.select(F.col("key").alias("group_id"), "seq", F.posexplode("ids").alias("pos", "user_id"))
        .where(F.col("user_id").isNotNull())
        .select("group_id", "seq", F.col("pos").cast("int").alias("pos"), "user_id")
    )
