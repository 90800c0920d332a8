"""The exact k-th value selection and the bucket plan of the ordering helpers."""

from pyspark.sql import functions as F

from changefold.operators.ordering import hot_keys_apart, plan_buckets, previous_row, value_at_rank


def test_value_at_rank_is_exact_even_with_a_coarse_sketch(spark):
    values = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("v"))
    values = values.unionByName(values.limit(100))  # repeats must count once
    ordered = sorted({(i * 7) % 5003 for i in range(5000)})
    for k in (0, 1, 1666, 2499, 3333, len(ordered) - 1):
        assert value_at_rank(values, "v", k, accuracy=10) == ordered[k]
    assert value_at_rank(values, "v", len(ordered)) is None


def test_bucket_plan_covers_the_seq_range(spark):
    seqs = spark.range(100, 10100).withColumnRenamed("id", "seq")
    plan = plan_buckets(seqs, rows_per_bucket=1000)
    assert plan.count == 10
    buckets = seqs.select(plan.of(F.col("seq")).alias("b")).groupBy("b").count().collect()
    assert sorted(r.b for r in buckets) == list(range(10))
    assert plan_buckets(seqs, rows_per_bucket=10**9) is None


def test_bucketed_steps_compute_their_input_once(spark):
    log = spark.range(0, 300).select((F.col("id") % 3).alias("key"), F.col("id").alias("seq"))
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    plan = plan_buckets(log, rows_per_bucket=50)
    df = log.mapInArrow(count, "key long, seq long")
    for step in ("one", "two", "three"):
        df = previous_row(df, ["key"], ["seq"], ["seq"], step, plan)
    rows = df.collect()
    assert computed.value == 300
    assert all((r.one and r.one.seq) == (r.seq - 3 if r.seq > 2 else None) for r in rows)


def test_only_hot_keys_take_the_bucketed_step(spark):
    log = spark.range(0, 400).select(F.when(F.col("id") % 4 > 0, "hot").otherwise(F.col("id").cast("string")).alias("key"), F.col("id").alias("seq"))
    log = log.unionByName(spark.sql("select cast(null as string) key, 400L seq"))
    plan, taken = plan_buckets(log, rows_per_bucket=100), []

    def step(df, buckets):
        taken.append((buckets is not None, df.count()))
        return previous_row(df, ["key"], ["seq"], ["seq"], "prev", buckets)

    rows = hot_keys_apart([(log, "key")], step, plan).collect()
    assert sorted(taken) == [(False, 101), (True, 300)]
    expected = {(r.key, r.seq, r.prev) for r in previous_row(log, ["key"], ["seq"], ["seq"], "prev").collect()}
    assert len(rows) == 401 and {(r.key, r.seq, r.prev) for r in rows} == expected
