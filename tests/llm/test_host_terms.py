"""Unwanted terms count as whole parts of a host name only."""

from pyspark.sql import functions as F

from changefold.llm import url_filter


def test_terms_inside_other_words_do_not_count(spark):
    hosts = {
        "downloads.example.org": False,
        "my-uploads.example.org": False,
        "threads.example.org": False,
        "alphabets.org": False,
        "ads.example.org": True,
        "free-bets.example.org": True,
        "www.my-casino:8080": True,
        "": False,
    }
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: r.hit for r in df.select("host", url_filter.has_rejected_term(F.col("host")).alias("hit")).collect()} == hosts
