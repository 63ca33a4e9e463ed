"""Invariants that hold whatever the data: sums, idempotence, partitioning, bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from churnscope import runs
from churnscope.operators.cleaning import clean_churn, clean_customerinfo
from churnscope.operators.ranking import exact_quantiles, nearest_rank_quantiles, value_ranks
from churnscope.plans import analyses
from churnscope.sources.tables import load_raw
from tests.builders import account, cleaned_tables, customer
from tests.conftest import data

SF = data("sf0.01")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_repairs_are_idempotent(spark):
    raw = load_raw(spark, SF)
    once = clean_churn(raw.churn)
    assert rows(clean_churn(once)) == rows(once)
    assert once.where((F.col("exited") == 1) & (F.col("is_active_member") == 1)).count() == 0
    assert once.count() == raw.churn.count()
    ci = clean_customerinfo(raw.customerinfo)
    assert ci.where(F.col("surname").contains("?")).count() == 0
    assert ci.count() == raw.customerinfo.count()


def test_band_counts_add_up(spark):
    from churnscope.functions.bands import AGE_BRACKETS, CREDIT_BANDS

    t = runs.cleaned(spark, SF)
    per_band = t.churn.groupBy(CREDIT_BANDS.label(F.col("credit_score")).alias("b")).count().collect()
    assert sum(r["count"] for r in per_band) == t.churn.count() and len(per_band) <= 5
    brackets = analyses.tenure_by_age_bracket(t).collect()
    exited = t.customerinfo.join(t.churn, "customer_id").where(F.col("exited") == 1)
    per_bracket = exited.groupBy(AGE_BRACKETS.label(F.col("age")).alias("b")).agg(F.count_distinct("customer_id").alias("n"))
    assert sorted(r.total_churn_customer for r in brackets) == sorted(r.n for r in per_bracket.collect())


def test_results_do_not_depend_on_partitioning(spark):
    t = runs.cleaned(spark, SF)
    shuffled = t.with_frames(
        customerinfo=t.customerinfo.repartition(13, "surname"), churn=t.churn.repartition(7, "balance")
    )
    for name in ["churn_by_credit_card", "location_churn_rank", "joins_year_month_totals", "salary_by_gender_activity"]:
        assert rows(getattr(analyses, name)(t)) == rows(getattr(analyses, name)(shuffled)), name


def test_year_month_totals_equal_direct_window_form(spark):
    from pyspark.sql import Window

    ci = runs.cleaned(spark, SF).customerinfo
    y, m = F.year("bank_doj"), F.month("bank_doj")
    direct = ci.select(
        y.alias("year"),
        m.alias("month"),
        F.count("customer_id").over(Window.partitionBy(m)).alias("monthly_total_customer"),
        F.count("customer_id").over(Window.partitionBy(y)).alias("yearly_total_customer"),
    ).distinct()
    assert rows(direct) == rows(analyses.joins_year_month_totals(runs.cleaned(spark, SF)))


def test_value_ranks_against_brute_force(spark):
    values = [5, 1, 1, 3, None, 3, 3, 9, 2, 2, 7, 7, 7, 7, 0, 4, 4, 1]
    groups = ["a", "a", "b", "a", "a", "b", "b", "b", "a", "a", "b", "a", "a", "b", "b", None, None, None]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, v int")
    got = {(r.g, r.v): (r.rows, r.below) for r in value_ranks(df, ["g"], "v", partitions=3).collect()}
    assert len(got) == len({(g, v) for g, v in zip(groups, values) if v is not None})
    for g in ["a", "b", None]:
        vs = [v for gg, v in zip(groups, values) if gg == g and v is not None]
        for v in set(vs):
            assert got[(g, v)] == (vs.count(v), sum(1 for x in vs if x < v))


def test_exact_quantiles_against_brute_force(spark):
    values = [0.0, 0.0, 10.5, 3.25, 8.0, 8.0, 100.0, 42.5, 7.75]
    df = spark.createDataFrame([("r", v) for v in values] + [("s", 4.0), (None, 2.0), (None, 6.0)], "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p25": 0.25, "median": 0.5, "p75": 0.75}).collect()}
    assert (got[None].p25, got[None].median, got[None].p75) == (3.0, 4.0, 5.0)
    vs = sorted(values)
    for name, p in [("p25", 0.25), ("median", 0.5), ("p75", 0.75)]:
        pos = (len(vs) - 1) * p
        lo, hi = vs[math.floor(pos)], vs[math.ceil(pos)]
        assert math.isclose(getattr(got["r"], name), lo + (hi - lo) * (pos - math.floor(pos)))
        assert getattr(got["s"], name) == 4.0


def test_weighted_nearest_rank_quantiles_against_expanded_rows(spark):
    # (group, value, weight): ties, a heavy row, a null value, a null group and a one-row group.
    rows = [("a", 5, 1), ("a", 1, 3), ("a", 3, 1), ("a", None, 4), ("a", 9, 2), ("a", 3, 6),
            ("b", 7, 1000), ("b", 2, 1), ("b", 8, 1), (None, 4, 2), (None, 6, 1), ("c", 11, 1)]
    df = spark.createDataFrame(rows, "g string, v int, w long")
    probs = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.g: r for r in nearest_rank_quantiles(df, ["g"], "v", probs, weight="w").collect()}
    assert set(got) == {"a", "b", "c", None}
    for g in got:
        vs = sorted(v for gg, v, w in rows if gg == g and v is not None for _ in range(w))
        for name, p in probs.items():
            assert getattr(got[g], name) == vs[max(1, math.ceil(p * len(vs))) - 1], (g, name)


def test_correlation_laws(spark):
    pairs = [(1, 2), (2, 1), (3, 7), (5, 4), (8, 8)]
    base = cleaned_tables(spark, [customer(i, salary=s) for i, (s, _) in enumerate(pairs)], [account(i, balance=b) for i, (_, b) in enumerate(pairs)])
    swapped = cleaned_tables(spark, [customer(i, salary=b) for i, (_, b) in enumerate(pairs)], [account(i, balance=s) for i, (s, _) in enumerate(pairs)])
    scaled = cleaned_tables(spark, [customer(i, salary=s * 3) for i, (s, _) in enumerate(pairs)], [account(i, balance=b) for i, (_, b) in enumerate(pairs)])
    r = [analyses.corr_salary_balance_all(t).collect()[0][0] for t in (base, swapped, scaled)]
    assert -1 <= r[0] <= 1 and r[0] == r[1] == r[2]


def test_audits_are_empty_after_cleaning(spark):
    from churnscope.operators import audits

    t = runs.cleaned(spark, SF)
    raw = load_raw(spark, SF)
    assert audits.exited_active(raw.churn).count() > 0
    assert audits.exited_active(t.churn).count() == 0
    assert audits.surname_chars(raw.customerinfo).count() > 0
    assert audits.surname_chars(t.customerinfo).count() == 0
