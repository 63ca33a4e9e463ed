"""Every query with an expected-result SQL statement returns the same rows as DuckDB does."""

import math

import pytest

from churnscope import runs
from churnscope.operators import audits_sql
from churnscope.plans import analyses_sql, estimates_sql, jobs, jobs_sql, movements_sql, profiles_sql
from churnscope.streaming import jobs_sql as stream_sql
from tests.conftest import data
from tests.oracle import assert_same, duckdb_rows

PAIRS = {
    **{n: (getattr(runs, n), getattr(analyses_sql, f"{n.upper()}_SQL")) for n in [
        "balance_by_region", "top_salaries_in_quarter", "avg_products_cardholders", "churn_rate_by_gender",
        "credit_score_by_exit", "salary_by_gender_activity", "exit_rate_by_credit_segment",
        "active_long_tenure_by_region", "churn_by_credit_card", "most_common_product_count", "joins_by_year",
        "joins_by_month", "joins_year_month_totals", "balance_by_product_count", "income_rank_by_region_gender",
        "tenure_by_age_bracket", "corr_salary_balance_all", "corr_salary_balance_churned",
        "corr_salary_balance_retained", "corr_salary_credit_score", "credit_segment_churn_rank",
        "age_buckets_below_avg_cards", "location_churn_rank", "exit_category_counts", "surname_suffix_activity",
        "balance_age_segments", "balance_age_segments_corrected"]},
    **{n: (getattr(runs, n), getattr(profiles_sql, f"{n.upper()}_SQL")) for n in [
        "churn_rate_by_region", "churn_rate_by_age_bracket", "churn_rate_by_tenure", "churn_rate_by_product_count",
        "churn_rate_by_card_and_products",
        "churn_rate_by_activity", "gender_region_churn", "churn_segment_matrix", "join_cohort_churn",
        "credit_score_histogram", "churn_kpi_summary", "monthly_join_running_total", "joins_year_over_year",
        "top_balances_per_region", "balance_outliers_by_region", "high_value_churners",
        "corr_salary_balance_by_region", "balance_decile_churn", "balance_quartiles_by_region",
        "churn_rate_by_balance_range", "churn_rate_by_salary_band", "churn_segment_subtotals"]},
    **{n: (getattr(runs, n), getattr(audits_sql, f"{n.upper()}_SQL")) for n in [
        "audit_exited_active", "audit_nulls_churn", "audit_nulls_customerinfo", "audit_surname_chars",
        "audit_join_dates", "audit_repeated_churn_rows", "audit_duplicate_keys", "audit_orphan_customers",
        "audit_lookup_coverage"]},
    **{n: (getattr(runs, n), getattr(movements_sql, f"{n.upper()}_SQL")) for n in [
        "monthly_churn_rate", "reconcile_exits", "balance_change_by_snapshot", "balance_flow_by_region",
        "possible_duplicate_customers"]},
    "account_history": (jobs.account_history_job, movements_sql.ACCOUNT_HISTORY_SQL),
    "customer_master": (jobs.customer_master_job, movements_sql.CUSTOMER_MASTER_SQL),
    "refresh_account_table": (jobs.refresh_account_table_job, movements_sql.REFRESH_ACCOUNT_TABLE_SQL),
    "retention_target_list": (jobs.retention_target_list_job, movements_sql.RETENTION_TARGET_LIST_SQL),
    "approx_balance_quantiles_by_region": (
        runs.approx_balance_quantiles_by_region, estimates_sql.APPROX_BALANCE_QUANTILES_BY_REGION_SQL
    ),
    "customer_360": (runs.customer_360_view, profiles_sql.CUSTOMER_360_SQL),
    "clean_customerinfo": (jobs.clean_customerinfo_job, jobs_sql.CLEAN_CUSTOMERINFO_SQL),
    "clean_churn": (jobs.clean_churn_job, jobs_sql.CLEAN_CHURN_SQL),
    "clean_activecustomer": (jobs.clean_activecustomer_job, jobs_sql.CLEAN_ACTIVECUSTOMER_SQL),
    "clean_bank_tables": (jobs.clean_bank_tables_job, jobs_sql.CLEAN_BANK_TABLES_SQL),
    "rename_card_column": (jobs.rename_card_column_job, jobs_sql.RENAME_CARD_COLUMN_SQL),
    "stream_clean_customerinfo": (runs.stream_clean_customerinfo, jobs_sql.CLEAN_CUSTOMERINFO_SQL),
    "stream_churn_rate_by_region": (runs.stream_churn_rate_by_region, profiles_sql.CHURN_RATE_BY_REGION_SQL),
    "stream_monthly_joins": (runs.stream_monthly_joins, stream_sql.STREAM_MONTHLY_JOINS_SQL),
    "stream_dedup_customerinfo": (runs.stream_dedup_customerinfo, stream_sql.STREAM_DEDUP_CUSTOMERINFO_SQL),
    "stream_balance_drop_before_exit": (runs.stream_balance_drop_before_exit, stream_sql.STREAM_BALANCE_DROP_BEFORE_EXIT_SQL),
    "stream_quarantine_churn": (runs.stream_quarantine_churn, stream_sql.STREAM_QUARANTINE_CHURN_SQL),
}

# The small copy with extra nulls, repeated rows and repeated keys exercises every query.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_expected_sql(spark, name, folder):
    run, sql = PAIRS[name]
    assert_same(run(spark, data(folder)), data(folder), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_survival_matches_expected_sql(spark, folder):
    """The same steps in every region; the products of many factors agree to nine places."""
    columns, expected = duckdb_rows(data(folder), movements_sql.CUSTOMER_SURVIVAL_BY_REGION_SQL)
    found = runs.customer_survival_by_region(spark, data(folder))
    assert found.columns == columns and expected
    by_key = {tuple(r)[:4]: r.survival for r in found.collect()}
    assert by_key == pytest.approx({r[:4]: r[4] for r in expected}, abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_survival_difference_matches_expected_sql(spark, folder):
    columns, expected = duckdb_rows(data(folder), movements_sql.SURVIVAL_DIFFERENCE_BY_REGION_SQL)
    found = runs.survival_difference_by_region(spark, data(folder))
    assert found.columns == [*columns, "p_value"] and expected
    tails = [(*r, None if r[4] is None else math.erfc(math.sqrt(r[4] / 2))) for r in expected]
    for got, want in zip(sorted(map(tuple, found.collect())), sorted(tails)):
        assert got[:3] == want[:3] and got[3:] == pytest.approx(want[3:], rel=1e-7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_customer_estimates_are_close(spark, folder):
    _, expected = duckdb_rows(data(folder), estimates_sql.CUSTOMERS_BY_MONTH_SQL)
    found = sorted(map(tuple, jobs.customer_sketches_by_month_job(spark, data(folder)).collect()))
    assert [r[0] for r in found] == [r[0] for r in expected] and found
    for got, want in zip(found, expected):
        assert got[1:] == pytest.approx(want[1:], rel=0.05)
