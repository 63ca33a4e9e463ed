"""Writing jobs publish complete outputs once, never touch their input, and fail loudly."""

import os
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope.plans import analyses, jobs, jobs_sql, updates
from churnscope.schemas import CHURN, EVENT_SCHEMAS, RAW_CUSTOMERINFO
from churnscope.sources.storage import VersionedTable, buckets_evenly, list_names
from churnscope.sources.tables import SchemaMismatch, fits_broadcast, load_cleaned, load_raw, stored_schemas
from tests.builders import account, money
from tests.conftest import data
from tests.oracle import assert_same

SF = data("sf0.001")


def copy_of_raw(scratch_dir):
    """A private copy of the smallest raw tables, so a test may alter its input."""
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    for name in ["customerinfo", "churn", "geographies", "gender", "exitcustomer", "creditcard", "activecustomer"]:
        shutil.copy(os.path.join(SF, f"{name}.parquet"), folder)
    return folder


def test_clean_bank_tables_publishes_all_seven_once(spark, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    report = {r.table_name: (r.rows_in, r.rows_out) for r in jobs.clean_bank_tables(spark, SF, out).collect()}
    assert report["activecustomer"] == (4, 2)
    assert all(i == o for name, (i, o) in report.items() if name != "activecustomer")
    assert set(list_names(spark, out)) >= {f"{t}.parquet" for t in report} | {"quarantine", "audits"}
    before = sorted(os.listdir(out))
    jobs.clean_bank_tables(spark, SF, out)
    assert sorted(os.listdir(out)) == before
    assert not [n for n in os.listdir(scratch_dir) if n.startswith("_attempt")]
    cleaned = load_cleaned(spark, out)
    assert cleaned.customerinfo.schema["bank_doj"].dataType.simpleString() == "date"
    assert cleaned.churn.where((F.col("exited") == 1) & (F.col("is_active_member") == 1)).count() == 0


def test_mistyped_column_fails_before_writing(spark, scratch_dir):
    folder = copy_of_raw(scratch_dir)
    os.remove(os.path.join(folder, "churn.parquet"))
    # A deliberately mistyped copy of the account table, made for the test.
    spark.read.parquet(os.path.join(SF, "churn.parquet")).withColumn("tenure", F.col("tenure").cast("string")).write.parquet(
        os.path.join(folder, "churn.parquet")
    )
    out = os.path.join(scratch_dir, "clean")
    with pytest.raises(SchemaMismatch):
        jobs.clean_bank_tables(spark, folder, out).collect()
    assert not os.path.exists(out)


def test_bad_lookup_key_publishes_nothing(spark, scratch_dir):
    folder = copy_of_raw(scratch_dir)
    os.remove(os.path.join(folder, "activecustomer.parquet"))
    # A made-up lookup with a key that is not an integer.
    spark.createDataFrame([("0", "Inactive"), ("one", "Active")], "active_id string, active_category string").write.parquet(
        os.path.join(folder, "activecustomer.parquet")
    )
    out = os.path.join(scratch_dir, "clean")
    with pytest.raises(Exception):
        jobs.clean_bank_tables(spark, folder, out)
    assert not os.path.exists(out)
    assert not [n for n in os.listdir(scratch_dir) if n.startswith("_attempt")]


def test_rename_and_describe(spark, scratch_dir):
    renamed = jobs.rename_card_column(spark, SF, os.path.join(scratch_dir, "renamed"))
    assert renamed.columns == ["customer_id", "credit_score", "tenure", "balance", "num_of_products", "has_creditcard", "is_active_member", "exited"]
    assert renamed.count() == load_raw(spark, SF).churn.count()
    from churnscope.sources.tables import describe

    described = [tuple(r) for r in describe(renamed).collect()]
    assert [(p, n, t) for p, n, t, _ in described] == [
        (1, "customer_id", "bigint"), (2, "credit_score", "int"), (3, "tenure", "int"), (4, "balance", "decimal(18,2)"),
        (5, "num_of_products", "int"), (6, "has_creditcard", "int"), (7, "is_active_member", "int"), (8, "exited", "int"),
    ]


def test_churn_report_redoes_only_missing_results(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    manifest = {r.analysis: r.result_rows for r in jobs.churn_report(spark, SF, out).collect()}
    assert set(manifest) == set(analyses.REPORT)
    assert manifest["balance_by_region"] == spark.read.parquet(os.path.join(out, "results", "balance_by_region")).count()
    keep = os.path.getmtime(os.path.join(out, "results", "joins_by_year"))
    # Simulate a stop before one result was published.
    shutil.rmtree(os.path.join(out, "results", "balance_by_region"))
    again = {r.analysis: r.result_rows for r in jobs.churn_report(spark, SF, out).collect()}
    assert again == manifest
    assert os.path.getmtime(os.path.join(out, "results", "joins_by_year")) == keep


def test_report_tables_join_by_customer_without_a_shuffle(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cleaned")
    jobs.clean_bank_tables(spark, SF, out, by_customer=True)
    clustered, plain = jobs.load_clustered(spark, out), load_cleaned(spark, out)
    for name in ("customerinfo", "churn"):
        assert getattr(clustered, name).exceptAll(getattr(plain, name)).isEmpty()
        assert getattr(clustered, name).count() == getattr(plain, name).count()
    for name, analysis in analyses.REPORT.items():
        plan = analysis(clustered)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(customer_id" not in plan, name
    assert "hashpartitioning(customer_id" in analyses.location_churn_rank(plain)._jdf.queryExecution().executedPlan().toString()


def test_a_very_frequent_customer_is_not_put_in_one_bucket(spark):
    even = spark.range(2_000_000).select(F.col("id").alias("customer_id"))
    hot = even.select(F.when(F.col("customer_id") % 3 == 0, 7).otherwise(F.col("customer_id")).alias("customer_id"))
    assert buckets_evenly(even, "customer_id", 64) and not buckets_evenly(hot, "customer_id", 64)
    assert buckets_evenly(even.limit(0), "customer_id", 64)


def test_customer_sketches_read_only_new_files(spark, scratch_dir):
    """A first delivery that can no longer be read still counts when a second one comes."""
    rows = pq.read_table(os.path.join(SF, "account_snapshots.parquet"))
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "store")
    folder = os.path.join(src, "account_snapshots.parquet")
    os.makedirs(folder)
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), os.path.join(folder, "first.parquet"))
    jobs.refresh_customer_sketches(spark, src, out)
    os.rename(os.path.join(folder, "first.parquet"), os.path.join(scratch_dir, "away.parquet"))
    pq.write_table(rows.slice(half), os.path.join(folder, "second.parquet"))
    found = sorted(map(tuple, jobs.refresh_customer_sketches(spark, src, out).collect()))
    whole = sorted(map(tuple, jobs.refresh_customer_sketches(spark, SF, os.path.join(scratch_dir, "whole")).collect()))
    assert [r[0] for r in found] == [r[0] for r in whole]
    for got, want in zip(found, whole):
        assert got[1:] == pytest.approx(want[1:], rel=0.03)
    jobs.refresh_customer_sketches(spark, src, out)
    assert VersionedTable(spark, out).versions() == [0, 1]


def test_history_takes_in_late_and_corrected_rows(spark, scratch_dir):
    """A late value splits a period; a missing one leaves the last in place; a delivery seen before adds nothing."""
    out = os.path.join(scratch_dir, "store")
    day = lambda d: datetime(2020, 1, d)

    def deliver(name, *rows):
        src = os.path.join(scratch_dir, name)
        if not os.path.exists(src):
            spark.createDataFrame([(1, day(d), t, money(b)) for d, t, b in rows], EVENT_SCHEMAS["account_snapshots"]).write.parquet(
                os.path.join(src, "account_snapshots.parquet")
            )
        found = jobs.refresh_account_history(spark, src, out).orderBy("valid_from").collect()
        return [(r.valid_from.day, r.valid_to and r.valid_to.day, r.tenure, r.balance and int(r.balance)) for r in found]

    assert deliver("first", (3, 5, None), (9, None, 70), (12, 5, 70), (12, 5, 70)) == [(3, 9, 5, None), (9, None, 5, 70)]
    both = [(1, 3, None, 20), (3, 9, 5, 20), (9, 10, 5, 70), (10, 12, 5, 60), (12, None, 5, 70)]
    assert deliver("second", (10, None, 60), (1, None, 20)) == both
    assert deliver("first") == both and deliver("second") == both
    assert VersionedTable(spark, out).versions() == [0, 1]


def test_in_place_flag_repair(spark, scratch_dir):
    store = os.path.join(scratch_dir, "churn_store")
    table = VersionedTable(spark, store)
    table.commit(load_raw(spark, SF).churn)
    changed = updates.apply_flag_repair(spark, store)
    n = changed.count()
    assert n > 0 and changed.where(F.col("is_active_member") != 0).count() == 0
    assert table.current_version() == 1
    after = table.read(schema=CHURN)
    assert after.where((F.col("exited") == 1) & (F.col("is_active_member") == 1)).count() == 0
    assert after.count() == load_raw(spark, SF).churn.count()
    assert updates.apply_flag_repair(spark, store).count() == 0
    assert table.current_version() == 1
    assert changed.count() == n


def test_in_place_surname_strip(spark, scratch_dir):
    store = os.path.join(scratch_dir, "customer_store")
    # Made-up customer rows with broken surnames.
    VersionedTable(spark, store).commit(
        spark.createDataFrame(
            [(1, "Dixon?", 30, 1, None, 1, "1/1/2019"), (2, "??", 30, 1, None, 1, None), (3, "Smith", 30, 1, None, 1, None)],
            RAW_CUSTOMERINFO,
        )
    )
    changed = sorted(tuple(r) for r in updates.strip_surname(spark, store).collect())
    assert changed == [(1, "Dixon?", "Dixon"), (2, "??", "")]
    assert updates.strip_surname(spark, store).count() == 0
    surnames = sorted(r.surname for r in VersionedTable(spark, store).read(schema=RAW_CUSTOMERINFO).collect())
    assert surnames == ["", "Dixon", "Smith"]


def test_findings_tables_hold_every_audit(spark, scratch_dir):
    from churnscope.operators import audits

    out = os.path.join(scratch_dir, "clean")
    jobs.clean_bank_tables(spark, SF, out).collect()
    raw = load_raw(spark, SF)
    ci = spark.read.parquet(os.path.join(out, "audits", "customerinfo.parquet"))
    ch = spark.read.parquet(os.path.join(out, "audits", "churn.parquet"))
    assert ci.where(F.col("finding") == "nulls").count() == audits.rows_with_nulls(raw.customerinfo).count()
    assert ci.where(F.col("finding") == "surname_chars").count() == audits.surname_chars(raw.customerinfo).count()
    assert ci.where(F.col("finding") == "join_dates").count() == audits.join_dates(raw.customerinfo).count()
    assert ch.where(F.col("finding") == "exited_active").count() == audits.exited_active(raw.churn).count()
    assert ch.where(F.col("finding") == "nulls").count() == audits.rows_with_nulls(raw.churn).count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine", "customerinfo.parquet"))
    assert quarantine.columns == raw.customerinfo.columns
    assert quarantine.count() == audits.unparsed_join_dates(raw.customerinfo).count()
    for name, n in {
        "repeated_churn_rows": audits.repeated_rows(raw.churn).count(),
        "duplicate_keys": audits.all_duplicate_keys(raw).count(),
        "orphan_customers": audits.orphan_customers(raw.customerinfo, raw.churn).count(),
        "lookup_coverage": audits.lookup_coverage(raw, load_cleaned(spark, out)).count(),
    }.items():
        assert spark.read.parquet(os.path.join(out, "audits", f"{name}.parquet")).count() == n


def test_account_table_keeps_its_versions(spark, scratch_dir):
    store = os.path.join(scratch_dir, "accounts")
    both = (F.col("exited") == 1) & (F.col("is_active_member") == 1)
    repaired = jobs.write_cleaned_churn(spark, SF, store)
    assert repaired.where(both).count() == 0
    assert VersionedTable(spark, store).read(0).where(both).count() > 0
    jobs.write_cleaned_churn(spark, SF, store)
    assert VersionedTable(spark, store).versions() == [0, 1]


def deliver(spark, folder, rows):
    """Replace the snapshots of `folder` by some rows made up for the test."""
    snapshots = spark.createDataFrame(rows, EVENT_SCHEMAS["account_snapshots"])
    snapshots.write.mode("overwrite").parquet(os.path.join(folder, "account_snapshots.parquet"))


@pytest.mark.parametrize("registered", [False, True])
def test_deliveries_in_turn_all_count(spark, scratch_dir, registered):
    folder = copy_of_raw(scratch_dir)
    accounts = [account(1, balance=10, tenure=1), account(1, balance=20, tenure=1), account(2, balance=5, exited=1, active=1), account(3, balance=None)]
    os.remove(os.path.join(folder, "churn.parquet"))
    spark.createDataFrame(accounts, CHURN).write.parquet(os.path.join(folder, "churn.parquet"))
    store = os.path.join(scratch_dir, "store")
    refresh = lambda: jobs.refresh_account_table_job(spark, folder) if registered else jobs.refresh_account_table(spark, folder, store)
    found = lambda: sorted((r.customer_id, r.tenure, int(r.balance), r.is_active_member) for r in refresh().collect())
    day = lambda month: datetime(2020, month, 1)
    first = [(1, day(3), 4, money(300)), (2, day(3), None, money(50)), (3, day(2), 1, money(7)), (9, day(1), 1, money(1))]
    second = [(1, day(2), 9, money(900)), (1, day(4), None, money(400)), (3, day(1), 8, money(8))]
    deliver(spark, folder, first)
    assert found() == [(1, 4, 300, 0), (2, 3, 50, 0), (3, 1, 7, 0)]
    deliver(spark, folder, second)
    both = [(1, 4, 400, 0), (2, 3, 50, 0), (3, 1, 7, 0)]
    assert found() == both and found() == both
    if not registered:
        assert VersionedTable(spark, store).versions() == [0, 1]


def test_update_jobs_change_their_stored_table_once(spark, scratch_dir):
    folder = copy_of_raw(scratch_dir)
    for job, sql in [(updates.apply_flag_repair_job, jobs_sql.APPLY_FLAG_REPAIR_UPDATE_SQL), (updates.strip_surname_job, jobs_sql.STRIP_SURNAME_UPDATE_SQL)]:
        changed = job(spark, folder)
        assert_same(changed, folder, sql)
        assert changed.count() > 0 and job(spark, folder).count() == 0


def test_several_files_load_from_any_path_that_spark_opens(spark, scratch_dir):
    """A path that only Hadoop's file access knows, as that of an object store."""
    path = os.path.join(scratch_dir, "churn.parquet")
    spark.read.parquet(os.path.join(SF, "churn.parquet")).repartition(3).write.parquet(path)
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.bank.link./data", f"file:{scratch_dir}")
    assert len(stored_schemas(spark, "viewfs://bank/data/churn.parquet")) == 1
    assert load_raw(spark, "viewfs://bank/data").churn.count() == spark.read.parquet(path).count()
    spark.range(3).selectExpr("id AS customer_id").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        load_raw(spark, "viewfs://bank/data").churn


@pytest.mark.parametrize("change", [lambda df: df.drop("tenure"), lambda df: df.withColumn("tenure", F.col("tenure").cast("string"))])
def test_later_part_file_with_another_schema_fails(spark, scratch_dir, change):
    folder = copy_of_raw(scratch_dir)
    path = os.path.join(folder, "churn.parquet")
    good = spark.read.parquet(os.path.join(SF, "churn.parquet"))
    os.remove(path)
    good.coalesce(1).write.parquet(path)
    assert load_raw(spark, folder).churn.count() == good.count()
    # A deliberately damaged second delivery, made for the test.
    change(good.limit(100)).coalesce(1).write.mode("append").parquet(path)
    out = os.path.join(scratch_dir, "clean")
    with pytest.raises(SchemaMismatch):
        jobs.clean_bank_tables(spark, folder, out)
    assert not os.path.exists(out)


def test_lookup_that_grew_is_checked_again(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a folder", "lookup.parquet")
    spark.range(5).coalesce(1).write.parquet(path)
    assert fits_broadcast(spark.read.parquet(path), max_rows=6)
    spark.range(5).coalesce(1).write.mode("append").parquet(path)
    assert not fits_broadcast(spark.read.parquet(path), max_rows=6)
