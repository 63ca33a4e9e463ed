"""Results that follow the data, and keep their digits, whatever the session or the file splits."""

from decimal import Decimal

import pytest

from churnscope.operators.pairs import pair_correlation, pair_moments
from churnscope.plans import jobs
from churnscope.sources.storage import VersionedTable, exists, list_names, publish_once


def test_nearly_constant_values_keep_their_correlation(spark):
    rows = [(i, Decimal("150000.00") + i * Decimal("0.01"), Decimal("90000.00") + i * Decimal("0.01")) for i in range(3)]
    frame = spark.createDataFrame(rows, "customer_id long, x decimal(18,2), y decimal(18,2)")
    moments = pair_moments(frame.select("customer_id", "x"), "x", frame.select("customer_id", "y"), "y", [])
    assert moments.select(pair_correlation(moments)).first()[0] == 1.0


def test_a_rival_that_publishes_first_wins(spark, scratch_dir):
    target = f"{scratch_dir}/table/v00000000"

    def write(folder):
        spark.range(3).write.parquet(folder)
        spark.range(5).write.parquet(target)

    assert not publish_once(spark, target, write)
    assert spark.read.parquet(target).count() == 5
    assert list_names(spark, f"{scratch_dir}/table") == ["v00000000"]
    assert not [n for n in list_names(spark, target) if n.startswith("_attempt")]


def test_an_update_that_lost_says_so(spark, scratch_dir, monkeypatch):
    table = VersionedTable(spark, f"{scratch_dir}/table")
    monkeypatch.setattr(table, "current_version", lambda: None)
    assert table.commit(spark.range(3)) == 0
    with pytest.raises(RuntimeError):
        table.commit(spark.range(4))


def test_output_folder_follows_the_input_files(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/churn.parquet")
    first = jobs.run_folder(spark, "job", scratch_dir)
    assert jobs.run_folder(spark, "job", scratch_dir) == first
    spark.range(9).write.mode("append").parquet(f"{scratch_dir}/churn.parquet")
    assert jobs.run_folder(spark, "job", scratch_dir) != first
    stream = jobs.run_folder(spark, "job", scratch_dir, follows_files=False)
    assert not exists(spark, stream) and stream not in (first, jobs.run_folder(spark, "job", scratch_dir))
    assert not stream.startswith(spark.sparkContext.getCheckpointDir())
