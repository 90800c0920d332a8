"""Plain values are read without the checks that others take, with the same result."""

import pytest
from pyspark.sql import functions as F

from changefold.functions import json_codec as J
from changefold.operators import records

# Values made up for the test, some of them corrupted on purpose.
PLAIN_USERS = [
    '{"id":"u1","name":"A","group":null}', ' { "id" : "" ,\t"name" : "null", "group":"g 1"}\r\n', '{"id":null,"name":"Zoë 𝒳 true"}',
]
OTHER_USERS = [
    '{"name":"A","id":"u1"}', '{"id":"u\\"1","name":"\\u0041"}', '{"id":"u1","id":"u2","name":"A"}', '{"id":"u1","name":1}', "{}",
    '{"id":"u1","name":"A"}x', '{"id":"u1","name":"A"} ', '{"id":"u1","name":"A\n"}', '{"id":"u1",\x0b"name":"A"}', "null", "", None,
    '{"id":"u1","name":"A","group":null,"email":"e"}', '{"id":"u1","name":"A",}', "{'id':'u1','name':'A'}",
]
PLAIN_LISTS = ["[]", ' [ "u1" ,null,"u1", "" ]\n', '["null","tru,e]"]']
OTHER_LISTS = ['["u\\n1"]', '["u1",]', "[,]", '["u1" "u2"]', "[1]", '["u1"', '["u1"] []', '["u1\t"]', "[nul]", "null", "", None, '"u1"']


@pytest.mark.parametrize("plain, other, is_plain, decode, reason", [
    (PLAIN_USERS, OTHER_USERS, "is_plain_user", records.decode_users, J.user_value_reason),
    (PLAIN_LISTS, OTHER_LISTS, "is_plain_id_list", records.decode_id_lists, J.id_list_reason),
])
def test_plain_values_decode_like_others(spark, monkeypatch, plain, other, is_plain, decode, reason):
    log = spark.createDataFrame([(v,) for v in plain + other], "value string")
    found = {r.value for r in log.where(getattr(J, is_plain)(F.col("value"))).collect()}
    assert found == set(plain)
    result = decode(log).withColumn("why", reason(F.col("value"))).collect()
    monkeypatch.setattr(J, is_plain, lambda value: F.lit(False))
    assert decode(log).withColumn("why", reason(F.col("value"))).collect() == result


def test_long_plain_list(spark):
    log = spark.range(1).select(F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit('"u"'), 200_000), ","), F.lit("]")).alias("value"))
    assert log.where(J.is_plain_id_list(F.col("value"))).count() == 1
    assert records.decode_id_lists(log).select(F.size("ids")).head()[0] == 200_000
