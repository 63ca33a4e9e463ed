"""Hand-worked cases for the cleaning rules, the bands and the analyses.

All rows are made up for the tests; broken surnames and dates are deliberate.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from churnscope.functions.bands import AGE_BRACKETS, BALANCE_RANGES, CREDIT_BANDS, LIFE_STAGES
from churnscope.operators.cleaning import clean_activecustomer, clean_churn, clean_customerinfo, rename_column
from churnscope.plans import analyses, profiles
from tests.builders import account, cleaned_tables, customer, money


def labels(spark, band, values, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(band.label(F.col(df.columns[0]))).collect()]


def test_credit_bands_first_match(spark):
    got = labels(spark, CREDIT_BANDS, [800, 799, 740, 739, 670, 669, 580, 579, None], "s int")
    assert got == ["Excellent", "Very good", "Very good", "Good", "Good", "Fair", "Fair", "Poor", "Poor"]


def test_age_brackets_overlap_goes_low(spark):
    got = labels(spark, AGE_BRACKETS, [17, 18, 30, 31, 50, 51, None], "a int")
    assert got == ["Unknown", "18-30", "18-30", "30-50", "30-50", "50+", "Unknown"]


def test_balance_ranges_keep_gaps(spark):
    values = [money(v) for v in [0, 50000, 50000.50, 50001, 200000, -1, None]]
    got = labels(spark, BALANCE_RANGES, values, "b decimal(18,2)")
    assert got == ["Very Low", "Very Low", "Very High", "Low", "High", "Very High", "Very High"]


def test_life_stage_tests_balance(spark):
    df = spark.createDataFrame([(40, money(50)), (45, money(50)), (45, money(9000)), (17, money(9000))], "age int, b decimal(18,2)")
    got = [r[0] for r in df.select(LIFE_STAGES.label(F.col("age"), F.col("b"))).collect()]
    assert got == ["Adult", "Middle aged", "Old", "Old"]


def test_dates_parse_padded_and_reject_impossible(spark):
    raw = spark.createDataFrame(
        [customer(1, doj=d) for d in ["5/3/2019", "05/03/2019", "31/02/2019", " 5/3/2019\t", "2019-03-05", "", None]],
        "customer_id long, surname string, age int, gender_id int, estimated_salary decimal(18,2), geography_id int, bank_doj string",
    )
    got = [r.bank_doj for r in clean_customerinfo(raw).collect()]
    d = datetime.date(2019, 3, 5)
    assert got == [d, d, None, d, None, None, None]


def test_surname_strip_is_literal(spark):
    t = cleaned_tables(spark, [customer(i, surname=s) for i, s in enumerate(["Dixon?", "Le?n", "ANDERSON", "D'Arcy", "??", None])], [])
    assert [r.surname for r in t.customerinfo.orderBy("customer_id").collect()] == ["Dixon", "Len", "ANDERSON", "D'Arcy", "", None]


def test_flag_repair(spark):
    pairs = [(1, 1), (1, 0), (0, 1), (1, None), (None, 1), (1, 2)]
    t = cleaned_tables(spark, [], [account(i, exited=e, active=a) for i, (e, a) in enumerate(pairs)])
    got = [r.is_active_member for r in t.churn.orderBy("customer_id").collect()]
    assert got == [0, 0, 1, None, 1, 2]
    assert clean_churn(t.churn).collect() == t.churn.collect()


def test_blank_keys_dropped_null_kept(spark):
    df = spark.createDataFrame([("0", "Inactive"), ("1", "Active"), ("", ""), (None, "unknown")], "active_id string, active_category string")
    assert sorted(clean_activecustomer(df).collect(), key=lambda r: (r.active_id is None, r.active_id)) == [
        (0, "Inactive"), (1, "Active"), (None, "unknown")
    ]


def test_non_integer_key_fails(spark):
    df = spark.createDataFrame([("0", "Inactive"), ("x", "odd")], "active_id string, active_category string")
    with pytest.raises(Exception):
        clean_activecustomer(df).collect()


def test_salary_text_active_first(spark):
    customers = [customer(1, salary=200.4), customer(2, salary=100.5)]
    accounts = [account(1, active=1), account(2, active=0)]
    rows = analyses.salary_by_gender_activity(cleaned_tables(spark, customers, accounts)).collect()
    assert [(r.gender, r.avg_salary_active_inactive) for r in rows] == [("Male", "200 , 101")]


def test_monthly_totals_count_all_years(spark):
    customers = [customer(1, doj="1/1/2018"), customer(2, doj="1/1/2019"), customer(3, doj="1/2/2019")]
    rows = analyses.joins_year_month_totals(cleaned_tables(spark, customers, [])).collect()
    assert [tuple(r) for r in rows] == [(2019, 1, 2, 2), (2019, 2, 1, 2), (2018, 1, 2, 1)]


def test_rate_denominators_differ(spark):
    accounts = [account(1, score=700, card=1, exited=1), account(1, score=700, card=1, exited=1), account(2, score=700, card=1, exited=0)]
    t = cleaned_tables(spark, [], accounts)
    assert analyses.exit_rate_by_credit_segment(t).collect()[0].exit_rate == 66.67
    assert analyses.churn_by_credit_card(t).collect()[0].churn_rate == 100.0


def test_below_mean_brackets(spark):
    customers = [customer(1, age=20), customer(2, age=40), customer(3, age=40), customer(4, age=60), customer(5, age=60), customer(6, age=60)]
    accounts = [account(i, card=1) for i in range(1, 7)]
    rows = analyses.age_buckets_below_avg_cards(cleaned_tables(spark, customers, accounts)).collect()
    assert [tuple(r) for r in rows] == [("18-30", 1, 1, 2.0)]


def test_correlation_uses_complete_pairs(spark):
    pairs = [(1, 2), (2, 1), (3, 7), (4, None), (None, 9)]
    customers = [customer(i, salary=s) for i, (s, _) in enumerate(pairs)]
    accounts = [account(i, balance=b) for i, (_, b) in enumerate(pairs)]
    row = analyses.corr_salary_balance_all(cleaned_tables(spark, customers, accounts)).collect()[0]
    assert row.correlation_all_customers == 0.7777


@pytest.mark.parametrize("pairs", [[(1, 5), (2, 5), (3, 5)], [(1, 2)], []])
def test_degenerate_correlation_is_null(spark, pairs):
    customers = [customer(i, salary=s) for i, (s, _) in enumerate(pairs)]
    accounts = [account(i, balance=b) for i, (_, b) in enumerate(pairs)]
    rows = analyses.corr_salary_balance_all(cleaned_tables(spark, customers, accounts)).collect()
    assert len(rows) == 1 and rows[0][0] is None


def test_region_without_accounts_keeps_nulls(spark):
    t = cleaned_tables(spark, [customer(1, region=1), customer(2, region=2)], [account(1, balance=10)])
    rows = {r.geography_id: r for r in analyses.balance_by_region(t).collect()}
    assert rows[2].total_balance is None and rows[2].average_balance is None
    assert rows[1].total_balance == 10.0


def test_dense_rank_without_gaps(spark):
    accounts = [account(i, score=s, exited=1) for i, s in enumerate([810] * 5 + [750] * 5 + [600] * 3)]
    rows = analyses.credit_segment_churn_rank(cleaned_tables(spark, [], accounts)).collect()
    assert [r.credit_rank for r in rows] == [1, 1, 2]


def test_rank_precision_rounded_against_unrounded(spark):
    customers = [customer(1, region=1, gender=1, salary=10.00), customer(2, region=1, gender=1, salary=10.01),
                 customer(3, region=1, gender=1, salary=10.00), customer(4, region=1, gender=2, salary=10.00),
                 customer(5, region=1, gender=2, salary=10.00), customer(6, region=1, gender=2, salary=10.00)]
    ranks = {r.gender: r.gender_rank for r in analyses.income_rank_by_region_gender(cleaned_tables(spark, customers, [])).collect()}
    assert ranks == {"Male": 1, "Female": 2}
    customers = [customer(1, region=1, salary=1), customer(2, region=2, salary=1)]
    accounts = [account(1, balance=10.004, exited=1), account(2, balance=10.001, exited=1)]
    ranks = [r.location_rank for r in analyses.location_churn_rank(cleaned_tables(spark, customers, accounts)).collect()]
    assert ranks == [1, 1]


def test_top_product_count_tie_goes_to_smallest(spark):
    accounts = [account(1, products=2, exited=1), account(2, products=1, exited=1)]
    rows = analyses.most_common_product_count(cleaned_tables(spark, [], accounts)).collect()
    assert [tuple(r) for r in rows] == [(1, 1)]


def test_correlated_lookup_missing_and_ambiguous(spark):
    t = cleaned_tables(spark, [], [account(1, exited=0), account(2, exited=5), account(3, exited=None)])
    rows = {r.exited: r.exit_category for r in analyses.exit_category_counts(t).collect()}
    assert rows == {0: "Retained", 5: None, None: None}
    doubled = cleaned_tables(spark, [], [account(1, exited=0)], exitcustomer=[(0, "Retained"), (0, "Again"), (1, "Exited")])
    with pytest.raises(Exception):
        analyses.exit_category_counts(doubled).collect()


def test_suffix_match_is_case_blind_not_blank_blind(spark):
    names = ["Dixon?", "ANDERSON", "Dalton ", "Daltoñ", "Le?n"]
    customers = [customer(i, surname=s) for i, s in enumerate(names)]
    accounts = [account(i, active=1) for i in range(len(names))]
    rows = analyses.surname_suffix_activity(cleaned_tables(spark, customers, accounts)).collect()
    assert sorted(r.last_name for r in rows) == ["ANDERSON", "Dixon"]
    assert {r.active_category for r in rows} == {"Active"}


def test_rename_needs_the_old_column(spark):
    t = cleaned_tables(spark, [], [account(1)])
    assert rename_column(t.churn, "has_cr_card", "has_creditcard").columns[5] == "has_creditcard"
    with pytest.raises(ValueError):
        rename_column(t.churn, "missing", "x")


def test_half_up_rounding_on_exact_values(spark):
    # Means of 0.005 and 0.015 are ties at two places and round away from zero.
    accounts = [account(1, balance=0.01, exited=1, products=1), account(2, balance=0.00, exited=1, products=1)]
    rows = analyses.balance_by_product_count(cleaned_tables(spark, [], accounts)).collect()
    assert rows[0].avg_balance == 0.01
    accounts = [account(1, balance=-0.01, exited=1), account(2, balance=0.00, exited=1)]
    rows = analyses.balance_by_product_count(cleaned_tables(spark, [], accounts)).collect()
    assert rows[0].avg_balance == -0.01


def test_segment_rates_count_customers_once(spark):
    accounts = [account(1, tenure=2, exited=1), account(1, tenure=2, exited=0), account(2, tenure=2, exited=0)]
    rows = profiles.churn_rate_by_tenure(cleaned_tables(spark, [], accounts)).collect()
    assert [tuple(r) for r in rows] == [(2, 2, 1, 50.0)]


def test_strict_date_parsing_fails_on_bad_text(spark):
    from churnscope.operators.cleaning import parse_date

    ok = spark.createDataFrame([("5/3/2019",), (None,)], "d string")
    assert [r.d for r in parse_date(ok, "d", strict=True).collect()] == [datetime.date(2019, 3, 5), None]
    bad = spark.createDataFrame([("5/3/2019",), ("31/4/2017",)], "d string")
    with pytest.raises(Exception, match="unreadable d"):
        parse_date(bad, "d", strict=True).collect()
    assert [r.d for r in parse_date(bad, "d").collect()] == [datetime.date(2019, 3, 5), None]
