"""Entry points: each reads a folder of raw bank tables and returns one result.

Every function has the shape ``(spark, folder) -> DataFrame``. Analyses clean the
raw tables on the fly (the cleaning is a narrow projection inside the scan stage),
so each entry point can be run on its own against the delivered data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import audits
from churnscope.operators.cleaning import clean, clean_customerinfo
from churnscope.operators.pairs import by_customer
from churnscope.plans import analyses, estimates, exit_warnings, identities, jobs, models, movements, profiles
from churnscope.schemas import CHURN, CLEAN_CUSTOMERINFO, EVENT_SCHEMAS, EXIT_SNAPSHOTS, RAW_CUSTOMERINFO
from churnscope.sources.tables import Tables, load_events, load_raw
from churnscope.streaming import jobs as streams

LOG = logging.getLogger(__name__)


def cleaned(spark: SparkSession, folder: str) -> Tables:
    """The seven tables of ``folder``, read with their declared schemas and cleaned."""
    return clean(load_raw(spark, folder))


def balance_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.balance_by_region(cleaned(spark, folder))


def top_salaries_in_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_salaries_in_quarter(cleaned(spark, folder))


def avg_products_cardholders(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.avg_products_cardholders(cleaned(spark, folder))


def churn_rate_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.churn_rate_by_gender(cleaned(spark, folder))


def credit_score_by_exit(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.credit_score_by_exit(cleaned(spark, folder))


def salary_by_gender_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.salary_by_gender_activity(cleaned(spark, folder))


def exit_rate_by_credit_segment(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.exit_rate_by_credit_segment(cleaned(spark, folder))


def active_long_tenure_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.active_long_tenure_by_region(cleaned(spark, folder))


def churn_by_credit_card(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.churn_by_credit_card(cleaned(spark, folder))


def most_common_product_count(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.most_common_product_count(cleaned(spark, folder))


def joins_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.joins_by_year(cleaned(spark, folder))


def joins_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.joins_by_month(cleaned(spark, folder))


def joins_year_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.joins_year_month_totals(cleaned(spark, folder))


def balance_by_product_count(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.balance_by_product_count(cleaned(spark, folder))


def income_rank_by_region_gender(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.income_rank_by_region_gender(cleaned(spark, folder))


def tenure_by_age_bracket(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.tenure_by_age_bracket(cleaned(spark, folder))


def corr_salary_balance_all(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.corr_salary_balance_all(cleaned(spark, folder))


def corr_salary_balance_churned(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.corr_salary_balance_churned(cleaned(spark, folder))


def corr_salary_balance_retained(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.corr_salary_balance_retained(cleaned(spark, folder))


def corr_salary_credit_score(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.corr_salary_credit_score(cleaned(spark, folder))


def credit_segment_churn_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.credit_segment_churn_rank(cleaned(spark, folder))


def age_buckets_below_avg_cards(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.age_buckets_below_avg_cards(cleaned(spark, folder))


def location_churn_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.location_churn_rank(cleaned(spark, folder))


def exit_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.exit_category_counts(cleaned(spark, folder))


def surname_suffix_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.surname_suffix_activity(cleaned(spark, folder))


def balance_age_segments(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.balance_age_segments(by_customer(cleaned(spark, folder)))


def balance_age_segments_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.balance_age_segments_corrected(by_customer(cleaned(spark, folder)))


def churn_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_rate_by_region(by_customer(cleaned(spark, folder)))


def churn_rate_by_age_bracket(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_rate_by_age_bracket(by_customer(cleaned(spark, folder)))


def churn_rate_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_rate_by_tenure(cleaned(spark, folder))


def churn_rate_by_card_and_products(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_rate_by_card_and_products(cleaned(spark, folder))


def churn_rate_by_product_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_rate_by_product_count(cleaned(spark, folder))


def churn_rate_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_rate_by_activity(cleaned(spark, folder))


def gender_region_churn(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.gender_region_churn(by_customer(cleaned(spark, folder)))


def churn_segment_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_segment_matrix(by_customer(cleaned(spark, folder)))


def join_cohort_churn(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.join_cohort_churn(by_customer(cleaned(spark, folder)))


def credit_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.credit_score_histogram(cleaned(spark, folder))


def churn_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_kpi_summary(cleaned(spark, folder))


def monthly_join_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.monthly_join_running_total(cleaned(spark, folder))


def joins_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.joins_year_over_year(cleaned(spark, folder))


def top_balances_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_balances_per_region(cleaned(spark, folder))


def balance_outliers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.balance_outliers_by_region(cleaned(spark, folder))


def high_value_churners(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.high_value_churners(cleaned(spark, folder))


def corr_salary_balance_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.corr_salary_balance_by_region(cleaned(spark, folder))


def balance_decile_churn(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.balance_decile_churn(cleaned(spark, folder))


def balance_quartiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.balance_quartiles_by_region(cleaned(spark, folder))


def customer_360_view(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded wide table, computed lazily and not written."""
    return profiles.customer_360(cleaned(spark, folder))


def audit_exited_active(spark: SparkSession, folder: str) -> DataFrame:
    return audits.exited_active(load_raw(spark, folder).churn)


def audit_nulls_churn(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rows_with_nulls(load_raw(spark, folder).churn)


def audit_nulls_customerinfo(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rows_with_nulls(load_raw(spark, folder).customerinfo)


def audit_surname_chars(spark: SparkSession, folder: str) -> DataFrame:
    return audits.surname_chars(load_raw(spark, folder).customerinfo)


def audit_join_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.join_dates(load_raw(spark, folder).customerinfo)


def audit_repeated_churn_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_rows(load_raw(spark, folder).churn)


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.all_duplicate_keys(load_raw(spark, folder))


def audit_orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return audits.orphan_customers(raw.customerinfo, raw.churn)


def audit_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return audits.lookup_coverage(raw, clean(raw))


def monthly_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return movements.monthly_churn_rate(cleaned(spark, folder), load_events(spark, folder, "exits"))


def customer_survival_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return movements.customer_survival_by_region(cleaned(spark, folder), load_events(spark, folder, "exits"))


def reconcile_exits(spark: SparkSession, folder: str) -> DataFrame:
    return movements.reconcile_exits(cleaned(spark, folder), load_events(spark, folder, "exits"))


def survival_difference_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return movements.survival_difference_by_region(cleaned(spark, folder), load_events(spark, folder, "exits"))


def churn_segment_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_segment_subtotals(by_customer(cleaned(spark, folder)))


def possible_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return identities.possible_duplicate_customers(cleaned(spark, folder).customerinfo)


def exit_time_factors(spark: SparkSession, folder: str) -> DataFrame:
    return models.exit_time_factors(cleaned(spark, folder), load_events(spark, folder, "exits"))


def exit_warning_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the forecast of the next exits for ``folder`` with its model and quality; return the scores."""
    events = [load_events(spark, folder, name) for name in ("exits", "account_snapshots")]
    out = jobs.run_folder(spark, "exit_warning_scores", folder)
    return exit_warnings.publish_exit_warnings(spark, cleaned(spark, folder).customerinfo, *events, out)


def balance_change_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return movements.balance_change_by_snapshot(load_events(spark, folder, "account_snapshots"), load_events(spark, folder, "exits"))


def balance_flow_by_region(spark: SparkSession, folder: str) -> DataFrame:
    events = [load_events(spark, folder, name) for name in ("account_snapshots", "exits")]
    return movements.balance_flow_by_region(cleaned(spark, folder), *events)


def clean_customerinfo_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customer rows, computed lazily and not written."""
    return clean_customerinfo(load_raw(spark, folder).customerinfo)


def approx_distinct_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_region(cleaned(spark, folder))


def approx_balance_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_balance_quantiles_by_region(cleaned(spark, folder))


def approx_median_salary_by_region_gender(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_median_salary_by_region_gender(cleaned(spark, folder))


def sample_accounts_by_exit(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.sample_accounts_by_exit(cleaned(spark, folder))


def churn_propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit or reload the churn model stored for ``folder``, record its held-out AUC, score customers."""
    out = jobs.run_folder(spark, "churn_propensity_scores", folder)
    result = models.churn_propensity(cleaned(spark, folder), f"{out}/model")
    models.store_metrics(spark, result, f"{out}/metrics")
    LOG.info("churn model stored at %s/model, held-out AUC %.4f", out, result.held_out_auc)
    return result.scores


def churn_driver_importance(spark: SparkSession, folder: str) -> DataFrame:
    return models.churn_driver_importance(cleaned(spark, folder))


def kmeans_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.kmeans_customer_segments(cleaned(spark, folder))


def _stream_folders(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    out = jobs.run_folder(spark, job, folder, follows_files=False)
    return f"{out}/sink", f"{out}/checkpoint"


def stream_clean_customerinfo(spark: SparkSession, folder: str) -> DataFrame:
    """Stream customerinfo through the cleaning into an appended table; return that table."""
    sink, checkpoint = _stream_folders(spark, "stream_clean_customerinfo", folder)
    source = streams.raw_stream(spark, folder, "customerinfo", RAW_CUSTOMERINFO)
    streams.run_to_end(streams.clean_customerinfo_stream(source, sink, checkpoint))
    return spark.read.schema(CLEAN_CUSTOMERINFO).parquet(f"{sink}/customerinfo")


def stream_churn_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Stream account rows against the static customer and region tables; return the current rates."""
    sink, checkpoint = _stream_folders(spark, "stream_churn_rate_by_region", folder)
    t = cleaned(spark, folder)
    source = streams.raw_stream(spark, folder, "churn", CHURN)
    regions_of = streams.customer_regions(t.customerinfo, t.lookup("geographies")).persist()
    try:
        streams.run_to_end(streams.churn_rate_by_region_stream(source, regions_of, sink, checkpoint))
    finally:
        regions_of.unpersist()
    return streams.latest_per_key(spark, sink, ["geography_id", "geography_location"])


def stream_monthly_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Stream customer records into per-month join counts; return the current counts."""
    sink, checkpoint = _stream_folders(spark, "stream_monthly_joins", folder)
    source = streams.raw_stream(spark, folder, "customerinfo", RAW_CUSTOMERINFO)
    streams.run_to_end(streams.monthly_joins_stream(source, sink, checkpoint))
    return streams.latest_per_key(spark, sink, ["join_year", "join_month"])


def stream_dedup_customerinfo(spark: SparkSession, folder: str) -> DataFrame:
    """Stream customer records, passing each distinct record once; return what was passed."""
    sink, checkpoint = _stream_folders(spark, "stream_dedup_customerinfo", folder)
    source = streams.raw_stream(spark, folder, "customerinfo", RAW_CUSTOMERINFO)
    streams.run_to_end(streams.dedup_customerinfo_stream(source, sink, checkpoint))
    return spark.read.schema(RAW_CUSTOMERINFO).parquet(sink)


def stream_exit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream account rows and raise one alert per exited high-balance customer; return the alerts."""
    sink, checkpoint = _stream_folders(spark, "stream_exit_alerts", folder)
    source = streams.raw_stream(spark, folder, "churn", CHURN)
    streams.run_to_end(streams.exit_alerts_stream(source, sink, checkpoint))
    return spark.read.parquet(sink)


def stream_quarantine_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Stream account rows into a repaired clean table and a quarantine; return the quarantine."""
    sink, checkpoint = _stream_folders(spark, "stream_quarantine_churn", folder)
    source = streams.raw_stream(spark, folder, "churn", CHURN)
    streams.run_to_end(streams.quarantine_churn_stream(source, sink, checkpoint))
    return spark.read.parquet(f"{sink}/quarantine")


def stream_balance_drop_before_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream exits and account snapshots together; return the exits before which the balance fell."""
    sink, checkpoint = _stream_folders(spark, "exit_snapshots_by_batch", folder)
    exits, snapshots = (streams.raw_stream(spark, folder, name, EVENT_SCHEMAS[name]) for name in ("exits", "account_snapshots"))
    streams.run_to_end(streams.exit_snapshots_stream(exits, snapshots, sink, checkpoint))
    return streams.balance_drops(spark.read.schema(EXIT_SNAPSHOTS).parquet(sink))


def churn_rate_by_balance_range(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_rate_by_balance_range(cleaned(spark, folder))


def churn_rate_by_salary_band(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.churn_rate_by_salary_band(by_customer(cleaned(spark, folder)))
