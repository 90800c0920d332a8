"""Decode keyed-log values once at the source and sort out the ones jobs cannot apply.

Each decoder keeps every row and adds:

* ``is_delete`` -- the value is null (a tombstone);
* ``reason`` -- why a non-null value cannot be applied (see
  :data:`changefold.functions.json_codec.REASONS`), null when it can;
* the decoded payload, null for deletes and invalid values.

Jobs then keep ``reason IS NULL`` rows: invalid values are skipped and change
nothing, and are never read as deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import json_codec as J


def _decoded(
    log: DataFrame, decode, decode_large, large_bytes: int, kind: str = "array<variant>",
    plain: Column | None = None, payload: Column | None = None,
) -> DataFrame:
    """Add the fields of ``decode(value, doc)`` (a struct) with the document parsed once.

    Values of more than ``large_bytes`` are parsed as ``kind`` and go through ``decode_large(parsed)``.
    Where ``plain`` holds, the value is known to be valid, and ``payload`` reads it without further checks.

    The struct comes out of a one-row generator, so a later filter on its
    fields stays above it instead of being pushed down and re-parsing.
    """
    body = J.let(J.json_document(F.col("value")), lambda d: decode(F.col("value"), d))
    large = J.let(J.large_value(F.col("value"), kind), decode_large)
    body = F.when(J.is_large(F.col("value"), large_bytes), large).otherwise(body)
    if plain is not None:
        read = F.struct(F.col("value").isNull().alias("is_delete"), F.lit(None).cast("string").alias("reason"), payload)
        small = plain & ~J.is_large(F.col("value"), large_bytes)
        body = F.when(F.col("value").isNull() | small, read).otherwise(body)
    return log.select("*", F.inline(F.array(body)))


def decode_users(log: DataFrame, out: str = "user", large_bytes: int = J.LARGE_BYTES) -> DataFrame:
    """Add ``is_delete``, ``reason`` and ``out`` (struct id, name, group) to a user log."""

    def decode(value, d):
        reason = J.user_value_reason(value, d)
        return F.struct(
            value.isNull().alias("is_delete"),
            reason.alias("reason"),
            F.when(value.isNotNull() & reason.isNull(), J.user_struct(d)).alias(out),
        )

    def decode_large(parsed):
        reason = J.large_user_reason(parsed)
        fields = (F.variant_get(F.try_element_at(parsed["items"], F.lit(f)), "$", "string").alias(f) for f in J.USER_FIELDS)
        return F.struct(F.lit(False).alias("is_delete"), reason.alias("reason"), F.when(reason.isNull(), F.struct(*fields)).alias(out))

    plain, payload = J.is_plain_user(F.col("value")), F.from_json("value", J.USER_STRUCT).alias(out)
    return _decoded(log, decode, decode_large, large_bytes, "map<string,variant>", plain, payload)


def decode_id_lists(log: DataFrame, out: str = "ids", large_bytes: int = J.LARGE_BYTES) -> DataFrame:
    """Add ``is_delete``, ``reason`` and ``out`` (array of ids, nulls kept) to a list log."""

    def decode(value, d):
        reason = J.id_list_reason(value, d)
        return F.struct(
            value.isNull().alias("is_delete"),
            reason.alias("reason"),
            F.when(value.isNotNull() & reason.isNull(), J.id_array(d)).alias(out),
        )

    def decode_large(parsed):
        reason = J.large_id_list_reason(parsed)
        ids = F.transform(parsed["items"], lambda v: F.variant_get(v, "$", "string"))
        return F.struct(F.lit(False).alias("is_delete"), reason.alias("reason"), F.when(reason.isNull(), ids).alias(out))

    plain, payload = J.is_plain_id_list(F.col("value")), F.from_json("value", "array<string>").alias(out)
    return _decoded(log, decode, decode_large, large_bytes, plain=plain, payload=payload)


def decode_group_lists(log: DataFrame, out: str = "members", large_bytes: int = J.LARGE_BYTES) -> DataFrame:
    """Add ``is_delete``, ``valid`` and ``out`` (array of user structs) to a group log."""

    def decode(value, d):
        ok = value.isNotNull() & d.isNotNull() & J.group_list_ok(d)
        return F.struct(
            value.isNull().alias("is_delete"),
            (value.isNull() | ok).alias("valid"),
            F.when(ok, J.members_array(d)).alias(out),
        )

    def decode_large(parsed):
        ok = F.coalesce(parsed["end"] & J.user_objects(parsed["items"]), F.lit(False))
        members = F.transform(parsed["items"], J.user_struct)
        return F.struct(F.lit(False).alias("is_delete"), ok.alias("valid"), F.when(ok, members).alias(out))

    return _decoded(log, decode, decode_large, large_bytes)


def valid_users(log: DataFrame) -> DataFrame:
    """User records that apply: non-null key and a null or valid value.

    Columns: key, seq, ts, value, user (null for deletes).
    """
    return (
        decode_users(log.where(F.col("key").isNotNull()).select("key", "seq", "ts", "value"))
        .where(F.col("reason").isNull())
        .drop("reason", "is_delete")
    )


def valid_lists(log: DataFrame) -> DataFrame:
    """Membership-list records that apply: non-null key and a null or valid value.

    Columns: key, seq, ts, source_partition (when present), ids (null for deletes).
    """
    cols = ["key", "seq", "ts", "value"] + (["source_partition"] if "source_partition" in log.columns else [])
    return (
        decode_id_lists(log.where(F.col("key").isNotNull()).select(*cols))
        .where(F.col("reason").isNull())
        .drop("reason", "is_delete", "value")
    )
