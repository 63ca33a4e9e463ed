"""Physical plans stay on the JVM, broadcast only checked lookups and push filters to the scan."""

import pytest

from pyspark.sql import functions as F

from churnscope import runs
from churnscope.plans import analyses, identities
from churnscope.sources import storage
from churnscope.sources.storage import gathered, gathered_alike
from churnscope.sources.tables import load_events
from tests.conftest import data

SF = data("sf0.01")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PROFILES_AND_AUDITS = [
    "churn_rate_by_region", "churn_rate_by_age_bracket", "churn_rate_by_tenure", "churn_rate_by_product_count",
    "churn_rate_by_activity", "gender_region_churn", "churn_segment_matrix", "join_cohort_churn",
    "credit_score_histogram", "churn_kpi_summary", "monthly_join_running_total", "joins_year_over_year",
    "top_balances_per_region", "balance_outliers_by_region", "high_value_churners", "corr_salary_balance_by_region",
    "churn_rate_by_balance_range", "churn_rate_by_salary_band", "customer_360_view",
    "approx_distinct_customers_by_region", "approx_balance_quantiles_by_region", "approx_median_salary_by_region_gender",
    "sample_accounts_by_exit", "audit_exited_active", "audit_nulls_churn", "audit_nulls_customerinfo",
    "audit_surname_chars", "audit_join_dates", "audit_repeated_churn_rows", "audit_duplicate_keys",
    "audit_orphan_customers", "audit_lookup_coverage",
]


@pytest.mark.parametrize("name", sorted(analyses.REPORT) + PROFILES_AND_AUDITS)
def test_no_python_and_no_cartesian_product(spark, name):
    text = plan_text(getattr(runs, name)(spark, SF))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in text, node


def test_lookups_are_broadcast(spark):
    text = plan_text(runs.balance_by_region(spark, SF))
    assert "BroadcastHashJoin" in text


def test_filters_and_columns_reach_the_scan(spark):
    df = runs.balance_by_product_count(spark, SF)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(exited), EqualTo(exited,1)]" in text
    assert "ReadSchema: struct<customer_id:bigint,balance:decimal(18,2),num_of_products:int,exited:int>" in text


def test_subtotals_take_sets_of_segments_through_the_levels_not_customers(spark):
    plan = runs.churn_segment_subtotals(spark, SF)._jdf.queryExecution().optimizedPlan().toString()
    above, found, _ = plan.partition("Generate explode(")
    assert found and "customer_id" not in above


def test_duplicate_keys_shuffle_each_table_once(spark):
    assert plan_text(runs.audit_duplicate_keys(spark, SF)).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("name, tables", [("audit_repeated_churn_rows", 1), ("audit_orphan_customers", 2)])
def test_audits_shuffle_rows_before_they_reduce_them(spark, name, tables):
    text = plan_text(getattr(runs, name)(spark, SF))
    assert text.count("Exchange hashpartitioning") == text.count("REPARTITION_BY_COL") == tables


def test_a_very_frequent_key_is_not_gathered(spark):
    rows = spark.range(300_000).withColumn("customer_id", F.col("id"))
    assert "Exchange hashpartitioning(customer_id" in plan_text(gathered(rows))
    assert "Exchange" not in plan_text(gathered(rows.withColumn("customer_id", F.lit(1))))


def test_customer_master_shuffles_no_joined_rows(spark):
    t = runs.cleaned(spark, SF)
    above, found, below = plan_text(identities.customer_master(t.customerinfo, t.churn, load_events(spark, SF, "exits"))).partition("FullOuter")
    assert found and "Exchange" not in above
    assert below.count("REPARTITION_BY_COL") == 2


def test_large_tables_are_gathered_in_parts_of_limited_rows(spark, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 1_000)
    rows = spark.range(100_000).withColumn("customer_id", F.col("id"))
    one, two = gathered_alike(rows, rows.limit(50_000))
    assert one.rdd.getNumPartitions() == two.rdd.getNumPartitions() == 150
    assert plan_text(one.join(two, "customer_id")).count("Exchange hashpartitioning(customer_id") == 2


@pytest.mark.parametrize("name, tables", [
    ("balance_age_segments", 2),
    ("balance_age_segments_corrected", 2),
    ("balance_flow_by_region", 3),
    ("churn_rate_by_region", 2),
    ("monthly_churn_rate", 2),
    ("churn_segment_matrix", 2),
])
def test_tables_joined_by_customer_are_shuffled_once(spark, name, tables):
    text = plan_text(getattr(runs, name)(spark, SF))
    assert text.count("Exchange hashpartitioning(customer_id") == text.count("REPARTITION_BY_COL") == tables
