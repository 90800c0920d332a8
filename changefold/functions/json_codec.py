"""Strict JSON decoding and compact encoding of log values, as Column expressions.

Values travel as JSON text.  They are parsed once, JVM-side, into Spark's
VARIANT type and checked against the shapes the jobs accept:

* a user value is one JSON object whose fields are only ``id``, ``name`` and
  ``group``, each a string or null;
* an id list is one JSON array whose elements are strings or nulls;
* a group list is one JSON array of such user objects.

A null value is a delete and is never "invalid".  Anything else that does not
fit (empty text, the text ``null``, truncation, single quotes, trailing text,
numbers where strings belong, unknown fields) is invalid and must be skipped,
never mistaken for a delete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_FIELDS = ("id", "name", "group")
USER_STRUCT = "struct<id:string,name:string,group:string>"
MEMBERS_TYPE = f"array<{USER_STRUCT}>"

# Reasons for rejecting a record, in the order they are checked.
REASONS = ("null_key", "empty", "not_json", "wrong_shape", "unknown_field")


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to ``v``.

    Spark would otherwise copy an expensive expression (a JSON parse) into
    every place that uses it, and again into any filter pushed below it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


# A VARIANT holds 128 MiB at most, can be larger than its text and takes no very long strings.  Longer values are decoded
# element by element or field by field.
LARGE_BYTES = 32 * 1024 * 1024

# Field name that closes the object a large list is wrapped in.
_END = "end of value"
_LARGE_OPTIONS = {"allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1)}


def _second_is_true(parsed: Column) -> Column:
    """Whether the second of exactly two elements is the literal ``true``, not text or a number read as true."""
    return let(
        F.try_variant_get(parsed, "$[1]", "variant"),
        lambda second: F.coalesce(F.schema_of_variant(second) == "BOOLEAN", F.lit(False))
        & F.try_variant_get(second, "$", "boolean")
        & F.try_variant_get(parsed, "$[2]", "variant").isNull(),
    )


def _single_document(value: Column) -> Column:
    """Two-parse check for values containing the text ``true``."""
    return let(
        F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))),
        lambda alone: F.try_variant_get(alone, "$[0]", "variant").isNotNull()
        & F.try_variant_get(alone, "$[1]", "variant").isNull(),
    )


def json_document(value: Column) -> Column:
    """VARIANT of ``value`` when it is exactly one JSON document, else null.

    The VARIANT parser stops after the first complete document and ignores
    what follows, so the text is parsed as the array ``[value,true]``.  When the
    value does not contain the literal ``true``, the ``true`` found as second
    element can only be the appended one, so the first element spans the
    whole value.  Values that do contain ``true`` also need ``[value]`` to
    hold exactly one element.
    """
    return let(
        F.try_parse_json(F.concat(F.lit("["), value, F.lit(",true]"))),
        lambda m: F.when(
            _second_is_true(m) & ((F.instr(value, "true") == 0) | _single_document(value)),
            F.try_variant_get(m, "$[0]", "variant"),
        ),
    )


# Most values are plain: text without escapes and user fields in the usual order.  A regular expression tells that they
# are valid, so they are read without the checks of :func:`json_document`.  All other values take these checks.  Repeats
# are possessive, so lists of any length need no stack.
PLAIN_BYTES = 1024 * 1024
_GAP = r"[ \t\n\r]*+"
_TEXT = r'(?:"[^"\\\p{Cntrl}]*+"|null)'
_FIELD = f'"%s"{_GAP}:{_GAP}{_TEXT}{_GAP}'
_PLAIN_USER = rf'^{_GAP}\{{{_GAP}{_FIELD % "id"},{_GAP}{_FIELD % "name"}(?:,{_GAP}{_FIELD % "group"})?\}}{_GAP}\z'
_PLAIN_ID_LIST = rf"^{_GAP}\[{_GAP}(?:{_TEXT}{_GAP}(?:,{_GAP}{_TEXT}{_GAP})*+)?\]{_GAP}\z"


def is_plain_user(value: Column) -> Column:
    """Whether a value is a valid user object that ``from_json`` reads as it is; false for many valid ones too."""
    return (F.octet_length(value) <= PLAIN_BYTES) & value.rlike(_PLAIN_USER)


def is_plain_id_list(value: Column) -> Column:
    """Whether a value is a valid id list that ``from_json`` reads as it is; false for many valid ones too."""
    return (F.octet_length(value) <= PLAIN_BYTES) & value.rlike(_PLAIN_ID_LIST)


def is_large(value: Column, large_bytes: int = LARGE_BYTES) -> Column:
    """Whether a value is too long to be parsed as one VARIANT."""
    return F.octet_length(value) > large_bytes


def large_value(value: Column, kind: str = "array<variant>") -> Column:
    """``struct<items, end boolean>`` of a value of any length, each element of a list or field of an object parsed on its own.

    The value is wrapped as the first field of an object.  ``end`` is null when
    it is not one JSON document; ``items`` is null when it is not of the ``kind``.

    A value might bring further fields along, so it is also read as the element
    of an array, where no field can follow it.
    """
    wrapped = F.concat(F.lit('{"items":'), value, F.lit(f',"{_END}":true}}'))
    parsed = F.from_json(wrapped, f"items {kind}, `{_END}` boolean", _LARGE_OPTIONS)
    element = F.from_json(F.concat(F.lit('{"items":['), value, F.lit("]}")), "items array<string>", _LARGE_OPTIONS)
    alone = F.size(element["items"]) == 1
    return let(parsed, lambda p: F.struct(p["items"].alias("items"), F.when(alone, p[_END]).alias("end")))


def large_id_list_reason(parsed: Column) -> Column:
    """Why a list read by :func:`large_value` is no id list, or null when it is one."""
    return (
        F.when(parsed["end"].isNull(), F.lit("not_json"))
        .when(parsed["items"].isNull() | ~F.forall(parsed["items"], _is_string_or_null), F.lit("wrong_shape"))
    )


def large_user_reason(parsed: Column) -> Column:
    """Why an object read by :func:`large_value` is no user object, or null when it is one."""
    names = F.map_keys(parsed["items"])
    return (
        F.when(parsed["end"].isNull() | (F.size(F.array_distinct(names)) < F.size(names)), F.lit("not_json"))
        .when(parsed["items"].isNull() | ~F.forall(F.map_values(parsed["items"]), _is_string_or_null), F.lit("wrong_shape"))
        .when(~F.forall(names, lambda k: k.isin(*USER_FIELDS)), F.lit("unknown_field"))
    )


def _is_string_or_null(v: Column) -> Column:
    return F.is_variant_null(v) | (F.schema_of_variant(v) == F.lit("STRING"))


def _object_fields(doc: Column) -> Column:
    return F.try_variant_get(doc, "$", "map<string,variant>")


def user_shape_ok(doc: Column) -> Column:
    """True when ``doc`` is an object whose every field is a string or null."""
    fields = _object_fields(doc)
    return fields.isNotNull() & F.forall(F.map_values(fields), _is_string_or_null)


def user_fields_known(doc: Column) -> Column:
    """True when every field name of the object ``doc`` is id, name or group."""
    fields = _object_fields(doc)
    return F.forall(F.map_keys(fields), lambda k: k.isin(*USER_FIELDS))


def id_list_shape_ok(doc: Column) -> Column:
    """True when ``doc`` is an array of strings and nulls ('[]' included)."""
    return F.schema_of_variant(doc).isin("ARRAY<STRING>", "ARRAY<VOID>")


def group_list_ok(doc: Column) -> Column:
    """True when ``doc`` is an array of user objects with known fields only."""
    return user_objects(F.try_variant_get(doc, "$", "array<variant>"))


def user_objects(elements: Column) -> Column:
    """True when all elements of a VARIANT array are user objects with known fields only."""

    def element_ok(e: Column) -> Column:
        fields = _object_fields(e)
        return (
            fields.isNotNull()
            & F.forall(F.map_values(fields), _is_string_or_null)
            & F.forall(F.map_keys(fields), lambda k: k.isin(*USER_FIELDS))
        )

    return elements.isNotNull() & F.forall(elements, element_ok)


def user_value_reason(value: Column, doc: Column | None = None) -> Column:
    """Why a non-null user value cannot be applied, or null when it can."""
    if doc is None:
        large = let(large_value(value, "map<string,variant>"), large_user_reason)
        checked = F.when(is_large(value), large).otherwise(let(json_document(value), lambda d: user_value_reason(value, d)))
        return F.when(value.isNotNull() & ~is_plain_user(value), checked)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value == "", F.lit("empty"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(~user_shape_ok(doc), F.lit("wrong_shape"))
        .when(~user_fields_known(doc), F.lit("unknown_field"))
    )


def id_list_reason(value: Column, doc: Column | None = None) -> Column:
    """Why a non-null membership-list value cannot be applied, or null."""
    if doc is None:
        checked = F.when(is_large(value), let(large_value(value), large_id_list_reason)).otherwise(
            let(json_document(value), lambda d: id_list_reason(value, d))
        )
        return F.when(value.isNotNull() & ~is_plain_id_list(value), checked)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value == "", F.lit("empty"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(~id_list_shape_ok(doc), F.lit("wrong_shape"))
    )


def user_struct(doc: Column) -> Column:
    """Decoded ``struct<id,name,group>`` of a validated user object."""
    return F.struct(
        F.variant_get(doc, "$.id", "string").alias("id"),
        F.variant_get(doc, "$.name", "string").alias("name"),
        F.variant_get(doc, "$.group", "string").alias("group"),
    )


def id_array(doc: Column) -> Column:
    """Decoded ``array<string>`` of a validated id list, nulls and repeats kept."""
    return F.variant_get(doc, "$", "array<string>")


def members_array(doc: Column) -> Column:
    """Decoded ``array<struct<id,name,group>>`` of a validated group list."""
    return F.variant_get(doc, "$", MEMBERS_TYPE)


def encode_members(members: Column) -> Column:
    """Compact JSON text of an array of user structs, null fields written out.

    Field order is id, name, group; no spaces; non-ASCII text is written as
    is and only quotes, backslashes and control characters are escaped.
    """
    return F.to_json(members, {"ignoreNullFields": "false"})
