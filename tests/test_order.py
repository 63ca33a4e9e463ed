"""Queries whose rows come in a stated order return them in that order."""

from churnscope import runs
from churnscope.functions.bands import AGE_BUCKETS_CORRECTED, BALANCE_RANGES_CORRECTED, CREDIT_BANDS
from tests.conftest import data

SF = data("sf0.01")


def collected(spark, name):
    return getattr(runs, name)(spark, SF).collect()


def non_increasing(values):
    return all(a >= b for a, b in zip(values, values[1:]))


def test_descending_totals(spark):
    for name, col in [
        ("active_long_tenure_by_region", "total_active_customer"),
        ("joins_by_year", "total_customer"),
        ("joins_by_month", "total_customer"),
        ("top_salaries_in_quarter", "highest_salary"),
    ]:
        assert non_increasing([r[col] for r in collected(spark, name)]), name


def test_mean_balance_descending_with_nulls_last(spark):
    values = [r.avg_balance for r in collected(spark, "balance_by_product_count")]
    present = [v for v in values if v is not None]
    assert non_increasing(present) and values[: len(present)] == present


def test_year_month_totals_order(spark):
    keys = [(r.yearly_total_customer, r.monthly_total_customer) for r in collected(spark, "joins_year_month_totals")]
    assert non_increasing(keys)


def test_band_orders(spark):
    bands = [r.credit_score_segment for r in collected(spark, "exit_rate_by_credit_segment")]
    assert bands == [b for b in CREDIT_BANDS.labels if b in bands]
    ranks = [r.credit_rank for r in collected(spark, "credit_segment_churn_rank")]
    assert ranks == sorted(ranks)
    brackets = [r.age_bracket for r in collected(spark, "tenure_by_age_bracket")]
    assert brackets == sorted(brackets)
    pairs = [(r.balance_range, r.age_bucket) for r in collected(spark, "balance_age_segments_corrected")]
    positions = [(BALANCE_RANGES_CORRECTED.labels.index(b), AGE_BUCKETS_CORRECTED.labels.index(a)) for b, a in pairs]
    assert positions == sorted(positions)


def test_time_orders(spark):
    months = [(r.join_year, r.join_month) for r in collected(spark, "monthly_join_running_total")]
    assert months == sorted(months)
    totals = [r.running_total for r in collected(spark, "monthly_join_running_total")]
    assert totals == sorted(totals)
    years = [r.year for r in collected(spark, "joins_year_over_year")]
    assert years == sorted(years)
