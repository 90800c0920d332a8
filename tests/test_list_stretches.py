"""Full member lists are built from few copies of each member."""

from pyspark.sql import functions as F

from changefold.operators import aggregates as AG


def test_lists_of_a_growing_group_are_not_shuffled(spark):
    # 400 users join one group, one by one: 80,200 list entries.
    n = F.col("id").cast("int")
    user = F.concat(F.lit("u"), n)
    changes = spark.range(400).select(
        F.lit("g").alias("group_id"), user.alias("member_key"), F.col("id").alias("seq"), F.lit(1).alias("pos"),
        F.lit("add").alias("kind"), user.alias("user_id"), F.lit("A").alias("name"),
    )
    assert AG.list_stretches(changes).agg(F.sum(F.size("_entries"))).head()[0] < 2000
    lists = AG.retracting_aggregate(changes).collect()
    assert sorted((r.seq, [m.id for m in r.members]) for r in lists) == [(i, [f"u{j}" for j in range(i + 1)]) for i in range(400)]
