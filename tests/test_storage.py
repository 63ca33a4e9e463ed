"""Publishing is all-or-nothing and happens once; versioned tables move forward atomically."""

import os

import pytest

from churnscope.sources.storage import VersionedTable, list_names, publish_once, write_parquet_once


def test_publish_once_skips_a_published_target(spark, scratch_dir):
    target = os.path.join(scratch_dir, "out")
    df = spark.range(10)
    assert write_parquet_once(df, target) is True
    assert write_parquet_once(spark.range(99), target) is False
    assert spark.read.parquet(target).count() == 10
    assert [n for n in os.listdir(scratch_dir)] == ["out"]


def test_failed_write_publishes_nothing_and_leaves_no_attempt(spark, scratch_dir):
    target = os.path.join(scratch_dir, "out")

    def write(folder):
        spark.range(5).write.parquet(os.path.join(folder, "part_one"))
        raise RuntimeError("stopped midway")

    with pytest.raises(RuntimeError):
        publish_once(spark, target, write)
    assert os.listdir(scratch_dir) == []


def test_versions_are_numbered_and_read_back(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    assert table.current_version() is None
    assert table.commit(spark.range(3)) == 0
    assert table.commit(spark.range(7)) == 1
    assert table.read().count() == 7 and table.read(0).count() == 3
    assert list_names(spark, table.root) == ["v00000000", "v00000001"]
