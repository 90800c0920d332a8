"""Texts with very many secrets, and tables whose columns bear names that operators use; all made up for the tests."""

import re

from pyspark.sql import functions as F

from changefold.llm import secret_scan, sharding


def test_places_of_many_matches(spark):
    text = "".join(f"note {i} token=abcdef{i:05d};\n" for i in range(9000))
    docs = spark.createDataFrame([(1, text), (2, text[:1500]), (3, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets if s.kind == "assign"] for r in secret_scan.find_secrets(docs).collect()}
    places = [m.span() for m in re.finditer(r"token=[a-z0-9]+", text)]
    assert found == {1: places, 2: [p for p in places if p[1] <= 1500], 3: []}


def test_shards_leave_other_columns_alone(spark):
    docs = spark.range(500).select("id", (F.col("id") % 9).alias("link"), F.lit("here").alias("origin"), F.lit(7).alias("is_linked"), F.lit(-1).alias("slot"))
    dealt = sharding.deal(docs, 7)
    assert dealt.columns == ["id", "link", "origin", "is_linked", "shard", "slot"]
    rows = dealt.collect()
    assert sorted(r.id for r in rows) == list(range(500))
    assert all((r.link, r.origin, r.is_linked) == (r.id % 9, "here", 7) for r in rows)
    sizes = [sum(r.shard == s for r in rows) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert all({r.slot for r in rows if r.shard == s} == set(range(n)) for s, n in enumerate(sizes))
