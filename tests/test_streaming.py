"""Streaming jobs give the batch answer whatever the batching, and resume without loss or repeats."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope.operators.cleaning import clean_churn
from churnscope.plans import jobs_sql, profiles_sql
from churnscope.schemas import CHURN, EVENT_SCHEMAS, EXIT_SNAPSHOTS, RAW_CUSTOMERINFO
from churnscope.sources.tables import load_raw
from churnscope.streaming import jobs as streams
from churnscope.streaming import jobs_sql as stream_sql
from tests.conftest import data
from tests.oracle import assert_same

SF = data("sf0.01")


def split_table(src_folder, table, dest_folder, parts):
    """Copy ``table`` into ``parts`` files in row order, to arrive as several batches."""
    rows = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    target = os.path.join(dest_folder, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:05d}.parquet")
        pq.write_table(rows.slice(i * step, step), path)
        paths.append(path)
    return target, paths


def stream_of(spark, folder, table, schema):
    return streams.raw_stream(spark, folder, table, schema, max_files_per_trigger=1)


def test_cleaning_stream_over_several_batches(spark, scratch_dir):
    split_table(SF, "customerinfo", scratch_dir, 4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    streams.run_to_end(streams.clean_customerinfo_stream(stream_of(spark, scratch_dir, "customerinfo", RAW_CUSTOMERINFO), out, ckpt))
    assert_same(spark.read.parquet(f"{out}/customerinfo"), SF, jobs_sql.CLEAN_CUSTOMERINFO_SQL)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.where(F.col("bank_doj").isNull()).count() == 0 and quarantined.count() > 0


def test_region_rates_resume_after_a_stop(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    target, paths = split_table(SF, "churn", src, 4)
    held_back = [p + ".held" for p in paths[2:]]
    for p, h in zip(paths[2:], held_back):
        os.rename(p, h)
    for name in ["customerinfo", "geographies"]:
        os.symlink(os.path.join(SF, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    raw = load_raw(spark, SF)
    from churnscope.operators.cleaning import clean

    t = clean(raw)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def run():
        q = streams.churn_rate_by_region_stream(
            stream_of(spark, src, "churn", CHURN), streams.customer_regions(t.customerinfo, t.lookup("geographies")), out, ckpt
        )
        streams.run_to_end(q)

    run()
    first = streams.latest_per_key(spark, out, ["geography_id", "geography_location"]).count()
    assert first > 0
    for p, h in zip(paths[2:], held_back):
        os.rename(h, p)
    run()
    assert_same(streams.latest_per_key(spark, out, ["geography_id", "geography_location"]), SF, profiles_sql.CHURN_RATE_BY_REGION_SQL)


def test_monthly_joins_count_late_rows(spark, scratch_dir):
    split_table(SF, "customerinfo", scratch_dir, 3)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    streams.run_to_end(streams.monthly_joins_stream(stream_of(spark, scratch_dir, "customerinfo", RAW_CUSTOMERINFO), out, ckpt))
    assert_same(streams.latest_per_key(spark, out, ["join_year", "join_month"]), SF, stream_sql.STREAM_MONTHLY_JOINS_SQL)


def test_dedup_remembers_across_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    target, paths = split_table(SF, "customerinfo", src, 2)
    hidden = paths[1] + ".held"
    os.rename(paths[1], hidden)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    streams.run_to_end(streams.dedup_customerinfo_stream(stream_of(spark, src, "customerinfo", RAW_CUSTOMERINFO), out, ckpt))
    os.rename(hidden, paths[1])
    # A copy of an already-passed record arrives after the restart.
    pq.write_table(pq.read_table(paths[0]).slice(0, 50), os.path.join(target, "part-00009.parquet"))
    streams.run_to_end(streams.dedup_customerinfo_stream(stream_of(spark, src, "customerinfo", RAW_CUSTOMERINFO), out, ckpt))
    assert_same(spark.read.parquet(out), SF, stream_sql.STREAM_DEDUP_CUSTOMERINFO_SQL)


def test_exit_alerts_once_per_customer(spark, scratch_dir):
    split_table(SF, "churn", scratch_dir, 3)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    streams.run_to_end(streams.exit_alerts_stream(stream_of(spark, scratch_dir, "churn", CHURN), out, ckpt, threshold=100000))
    alerts = spark.read.parquet(out)
    raw = load_raw(spark, SF).churn
    qualifying = raw.where((F.col("exited") == 1) & (F.col("balance") >= 100000))
    assert alerts.count() == alerts.select("customer_id").distinct().count()
    assert {r[0] for r in alerts.select("customer_id").collect()} == {r[0] for r in qualifying.select("customer_id").distinct().collect()}
    assert alerts.join(qualifying, ["customer_id", "balance"], "left_anti").count() == 0


def test_quarantine_split_keeps_every_row(spark, scratch_dir):
    split_table(SF, "churn", scratch_dir, 3)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    streams.run_to_end(streams.quarantine_churn_stream(stream_of(spark, scratch_dir, "churn", CHURN), out, ckpt))
    assert_same(spark.read.parquet(f"{out}/quarantine"), SF, stream_sql.STREAM_QUARANTINE_CHURN_SQL)
    valid = spark.read.parquet(f"{out}/churn")
    raw = load_raw(spark, SF).churn
    assert valid.count() + spark.read.parquet(f"{out}/quarantine").count() == raw.count()
    assert valid.where((F.col("exited") == 1) & (F.col("is_active_member") == 1)).count() == 0


@pytest.mark.parametrize("late", ["exits", "account_snapshots"])
def test_balance_drops_count_late_rows_after_a_stop(spark, scratch_dir, late):
    """One table arrives whole, half of the other only after a restart, with old rows sent again."""
    src, out, ckpt = (os.path.join(scratch_dir, name) for name in ("src", "out", "ckpt"))
    targets = {name: split_table(SF, name, src, 4) for name in ("exits", "account_snapshots")}
    held = [(p, os.path.join(scratch_dir, os.path.basename(p))) for p in targets[late][1][:2]]
    for path, hidden in held:
        os.rename(path, hidden)

    def run():
        sides = [stream_of(spark, src, name, EVENT_SCHEMAS[name]) for name in ("exits", "account_snapshots")]
        streams.run_to_end(streams.exit_snapshots_stream(*sides, out, ckpt))
        return spark.read.schema(EXIT_SNAPSHOTS).parquet(out)

    before = run().count()
    for path, hidden in held:
        os.rename(hidden, path)
    pq.write_table(pq.read_table(targets[late][1][3]), os.path.join(targets[late][0], "part-00009.parquet"))
    matches = run()
    assert 0 < before < matches.count() == matches.distinct().count()
    assert_same(streams.balance_drops(matches), SF, stream_sql.STREAM_BALANCE_DROP_BEFORE_EXIT_SQL)


def test_balance_drops_hold_no_rows_in_memory_between_batches(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    sides = [streams.raw_stream(spark, SF, name, EVENT_SCHEMAS[name]) for name in ("exits", "account_snapshots")]
    query = streams.exit_snapshots_stream(*sides, out, ckpt)
    streams.run_to_end(query)
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)


@pytest.mark.parametrize("bad", [1, 2])
def test_quarantine_reasons(spark, bad):
    rows = [(1, 600, 1, None, 1, 1, 0, 0), (2, 600, 1, None, 1, 2, 0, 0), (3, 600, 1, None, 1, bad, 0, 1)]
    df = spark.createDataFrame(rows, CHURN).withColumn("reason", streams.quarantine_reason())
    assert [r.reason for r in df.orderBy("customer_id").collect()] == ["null_value", "null_value", "null_value"]
    ok = spark.createDataFrame([(4, 600, 1, 5, 1, bad, 0, 1)], "customer_id long, credit_score int, tenure int, balance int, num_of_products int, has_cr_card int, is_active_member int, exited int")
    reason = ok.select(streams.quarantine_reason()).collect()[0][0]
    assert reason == (None if bad == 1 else "bad_flag")
    assert clean_churn(ok).collect()[0].is_active_member == 0
