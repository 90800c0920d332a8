"""Steps that two results share are done once."""

import pytest
from pyspark.sql import functions as F

from changefold.operators import tables as TB
from changefold.plans import jobs
from changefold.plans import user_groups as UG
from changefold.streaming.text_import import _load_batch


@pytest.mark.parametrize("job", [jobs.multi_group_users, jobs.lost_members])
def test_one_users_table_for_both_modes(spark, small, monkeypatch, job):
    built, live_users = [], TB.live_users
    for module in (TB, UG):
        monkeypatch.setattr(module, "live_users", lambda records: built.append(1) or live_users(records))
    assert job(spark, small).count() > 0
    assert len(built) == 1


def test_imported_lines_are_counted_as_written(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    # Made-up lines of one file.
    files = spark.createDataFrame([("import/t/a.txt", "k|1\nno record\nk|2")], "path string, value string")
    _load_batch(spark, str(tmp_path), files.select("path", counted("value").alias("value")), 0)
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/counts/batch_id=0").select("topic", "records").collect()] == [("t", 2)]
    assert reads.value <= 3  # twice for the accepted lines, once for the rejected ones
