"""Reading, appending and exporting logs; the strict JSON rules on made-up values."""

import pytest
from pyspark.sql import functions as F

from changefold.functions import json_codec as J
from changefold.operators import records
from changefold.plans import jobs, reports
from changefold.sources import logs as LG
from changefold.workspace import run_folder


def test_log_schema_is_enforced(spark):
    folder = run_folder(spark, "bad-log")
    spark.createDataFrame([(1, "k", "v")], "seq int, key string, value string").write.parquet(folder)
    with pytest.raises(LG.LogSchemaError):
        LG.read_log(spark, folder)


def test_appends_keep_every_row_and_deletes(spark, small):
    path = run_folder(spark, "append") + "/log"
    log = LG.load_table(spark, small, "user_lists").select("seq", "source_partition", "ts", "key", "value")
    LG.write_log(log, path)
    LG.write_log(log, path)
    back = LG.load_log(spark, path)
    assert back.count() == 2 * log.count()
    assert back.where("value is null").count() == 2 * log.where("value is null").count()
    assert back.subtract(log).count() == 0


# Made-up values: valid and invalid user objects and id lists.
CASES = [
    ('{"id":"u1","name":"A","group":null}', None, "wrong_shape"),
    (' {"name":"\\u00e9","id":"u1"} ', None, "wrong_shape"),
    ("{}", None, "wrong_shape"),
    ('{"id":1}', "wrong_shape", "wrong_shape"),
    ('{"id":"u1","email":"x"}', "unknown_field", "wrong_shape"),
    ('{"id":"u1","email":1}', "wrong_shape", "wrong_shape"),
    ("{'id':'u1'}", "not_json", "not_json"),
    ('{"id":"u1"', "not_json", "not_json"),
    ('{"id":"a"}{"id":"b"}', "not_json", "not_json"),
    ('{"id":"true"},true]', "not_json", "not_json"),
    ("", "empty", "empty"),
    (" ", "not_json", "not_json"),
    ("null", "wrong_shape", "wrong_shape"),
    ('[{"id":"u1"}]', "wrong_shape", "wrong_shape"),
    ('["a", null, "a"]', "wrong_shape", None),
    ("[ ]", "wrong_shape", None),
    ('["a",1]', "wrong_shape", "wrong_shape"),
    ('  ["a"]  trailing', "not_json", "not_json"),
    ('["a"],1]', "not_json", "not_json"),
    ('["a"],"yes"]', "not_json", "not_json"),
    ('{"id":"a"},1]', "not_json", "not_json"),
    ('[\n "a",\n "b"\n]', "wrong_shape", None),
]


def test_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _u, _l in CASES], "value string")
    got = df.select(
        "value", J.user_value_reason(F.col("value")).alias("u"), J.id_list_reason(F.col("value")).alias("l")
    ).collect()
    assert [(r.value, r.u, r.l) for r in got] == CASES


def test_decoding_keeps_text_and_encoding_is_compact(spark):
    value = '{"name":"Ma\\u0308x | \\"Q\\"\\n","id":" u1 ","group":"g"}'
    df = spark.createDataFrame([(value,)], "value string")
    user = df.select(J.let(J.json_document(F.col("value")), J.user_struct).alias("u")).first().u
    assert (user.id, user.name, user.group) == (" u1 ", 'Mäx | "Q"\n', "g")
    encoded = df.select(
        J.encode_members(F.array(J.let(J.json_document(F.col("value")), J.user_struct))).alias("e")
    ).first().e
    assert encoded == '[{"id":" u1 ","name":"Mäx | \\"Q\\"\\n","group":"g"}]'


def test_large_lists_decode_like_small_ones(spark):
    # Made-up values, each also taken through the way of large lists.
    values = [(v,) for v, _u, reason in CASES if v and reason != "empty"]
    values += [('["end of value"]',), ('["a"],"x":1',), ('["a"],"end of value":true',), ('["a"],"items":["b"]',), ('["a"]],"x":[["b"]',), ('["a"],["b"]',)]
    log = spark.createDataFrame(values, "value string")
    small = records.decode_id_lists(log).select("value", "ids", "reason").collect()
    large = records.decode_id_lists(log, large_bytes=0).select("value", "ids", "reason").collect()
    assert small == large
    users = [(v,) for v, reason, _l in CASES if v and reason != "empty"]
    users += [('{"id":"a"},"x":1',), ('{"id":"a","id":"b"}',), ('{"id":"a","name":null}',), ('{"id":1}',), ("{}",)]
    log = spark.createDataFrame(users, "value string")
    assert records.decode_users(log).collect() == records.decode_users(log, large_bytes=0).collect()
    groups = [('[{"id":"a","name":null},{"id":"b","group":"g"}]',), ('[{"id":1}]',), ("[]",), ('{"id":"a"}',), ("[null]",)]
    log = spark.createDataFrame(groups, "value string")
    small = records.decode_group_lists(log).collect()
    assert small == records.decode_group_lists(log, large_bytes=0).collect()


def test_values_beyond_the_size_of_one_parse(spark):
    """Made-up values of 34 MB: they are decoded or rejected for the same reasons as short ones."""
    def decoded(decode, start: str, end: str, *fields):
        value = F.concat(F.lit(start), F.expr("repeat('x', 34000000)"), F.lit(end))
        return tuple(decode(spark.range(1).select(value.alias("value"))).select("reason", *fields).first())

    n_ids = F.size("ids")
    assert decoded(records.decode_id_lists, '["end of value","', '"]', n_ids) == (None, 2)
    assert decoded(records.decode_id_lists, '["end of value","', '"', n_ids) == ("not_json", None)
    assert decoded(records.decode_id_lists, '["', '"],1', n_ids) == ("not_json", None)
    assert decoded(records.decode_users, '{"id":"u1","name":"', '"}', "user.id") == (None, "u1")
    assert decoded(records.decode_users, '{"id":"u1","name":"', "", "user.id") == ("not_json", None)


def test_published_changes_read_back_and_a_rerun_appends_nothing(spark, small):
    out = run_folder(spark, "published") + "/log"
    changes = jobs.publish_group_changes(spark, small, out).collect()
    log = LG.load_log(spark, out)
    assert len(changes) == log.count() == LG.distinct_records(log).count() > 0
    assert {(r.key, r.value) for r in log.collect()} == {(r.group_id, r.value) for r in changes}
    assert jobs.publish_group_changes(spark, small, out).count() == 0
    assert LG.load_log(spark, out).count() == len(changes)


def test_distinct_member_estimates_are_close(spark, small):
    lists = records.valid_lists(LG.load_table(spark, small, "user_lists"))
    exact = lists.select("key", F.explode_outer("ids").alias("i")).groupBy("key").agg(F.count_distinct("i").alias("n")).collect()
    got = {r.group_id: r.approx_members for r in jobs.approx_distinct_members(spark, small).collect()}
    assert len(got) == len(exact)
    assert all(abs(got[r.key] - r.n) <= 0.05 * r.n for r in exact)


def test_a_null_member_id_is_the_same_on_both_sides(spark):
    # A made-up group with one member without an id.
    groups = spark.createDataFrame([("g", None, "A")], "group_id string, user_id string, name string")
    published = spark.createDataFrame(
        [("g", '[{"id":null,"name":"A","group":"g"}]', 1)], "key string, value string, seq long"
    ).withColumn("batch_ts", F.current_timestamp())
    assert reports.reconcile(groups, published).count() == 0
