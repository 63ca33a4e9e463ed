"""The twenty-six churn analyses, each a function of the cleaned tables.

Every function takes a cleaned :class:`~churnscope.sources.tables.Tables` and returns
a lazy DataFrame. Joins are inner unless stated, pair every matching row (repeated
rows count each time) and decode codes through broadcast lookups. Means and rates
are rounded half up on their exact value (see :mod:`churnscope.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.bands import (
    AGE_BRACKETS,
    AGE_BUCKETS_CORRECTED,
    BALANCE_RANGES,
    BALANCE_RANGES_CORRECTED,
    CREDIT_BANDS,
    LIFE_STAGES,
)
from churnscope.functions.numeric import (
    exact_double,
    percent,
    round_ratio,
    rounded_mean,
    rounded_units,
)
from churnscope.functions.text import ends_with_ignoring_case
from churnscope.operators.lookups import decode, lookup_scalar
from churnscope.operators.pairs import collapse, pair_correlation, pair_moments, times
from churnscope.sources.tables import Tables


def balance_by_region(t: Tables) -> DataFrame:
    """Balance total, mean, maximum and minimum per region, keeping customers without accounts."""
    ci = decode(collapse(t.customerinfo, ["geography_id"]), t.lookup("geographies"), "geography_id", "geography_id")
    ch = collapse(t.churn, [], _sum=F.sum("balance"), _count=F.count("balance"), _max=F.max("balance"), _min=F.min("balance"))
    joined = ci.join(ch.drop("_rows"), "customer_id", "left")
    total = F.sum(times(F.col("_rows"), F.col("_sum")))
    return joined.groupBy("geography_id", "geography_location").agg(
        exact_double(total).alias("total_balance"),
        round_ratio(total, F.sum(times(F.col("_rows"), F.col("_count"))), 2, num_scale=2).alias("average_balance"),
        exact_double(F.max("_max")).alias("max_balance"),
        exact_double(F.min("_min")).alias("min_balance"),
    )


def top_salaries_in_quarter(t: Tables, quarter: int = 4, k: int = 5) -> DataFrame:
    """The ``k`` highest salaries among customers who joined in ``quarter`` of any year."""
    joined_in_quarter = t.customerinfo.where(F.quarter("bank_doj") == quarter)
    return (
        joined_in_quarter.orderBy(
            F.col("estimated_salary").desc_nulls_last(), F.col("customer_id").asc(), F.col("surname").asc_nulls_first()
        )
        .limit(k)
        .select("customer_id", "surname", F.col("estimated_salary").cast("double").alias("highest_salary"))
    )


def avg_products_cardholders(t: Tables) -> DataFrame:
    """Mean product count over account rows of credit-card holders."""
    return t.churn.where(F.col("has_cr_card") == 1).agg(
        rounded_mean(F.col("num_of_products"), 4).alias("avg_num_product_with_creditcard")
    )


def churn_rate_by_gender(t: Tables) -> DataFrame:
    """Exits per joined row, as a percentage, per gender, for the latest joining year."""
    latest_year = t.customerinfo.agg(F.max(F.year("bank_doj"))).scalar()
    cohort = collapse(t.customerinfo.where(F.year("bank_doj") == latest_year), ["gender_id"])
    ch = collapse(t.churn, [], _exits=F.sum("exited")).withColumnRenamed("_rows", "_accounts")
    joined = decode(cohort, t.lookup("gender"), "gender_id", "gender_id").join(ch, "customer_id")
    exits = F.sum(times(F.col("_rows"), F.col("_exits")))
    pairs = F.sum(times(F.col("_rows"), F.col("_accounts")))
    return joined.groupBy("gender_category").agg(round_ratio(exits * F.lit(100), pairs, 4).alias("churn_rate"))


def credit_score_by_exit(t: Tables) -> DataFrame:
    """Mean credit score of exited against retained account rows."""
    joined = decode(t.churn.select("exited", "credit_score"), t.lookup("exitcustomer"), "exited", "exit_id")
    return joined.groupBy("exit_category").agg(rounded_mean(F.col("credit_score"), 4).alias("avg_credit_score"))


def _activity_order(flag):
    """Active first, then inactive, then other codes by value, then a null flag."""
    return F.when(flag == 1, F.lit(0)).when(flag == 0, F.lit(1)).when(flag.isNull(), F.lit(3)).otherwise(F.lit(2))


def salary_by_gender_activity(t: Tables) -> DataFrame:
    """Per gender, mean salary of active and of inactive members joined into one text."""
    ci = collapse(t.customerinfo, ["gender_id"], _sal=F.sum("estimated_salary"), _sal_n=F.count("estimated_salary"))
    ci = decode(ci.drop("_rows"), t.lookup("gender"), "gender_id", "gender_id")
    joined = ci.join(collapse(t.churn, ["is_active_member"]), "customer_id")
    means = joined.groupBy("gender_category", "is_active_member").agg(
        rounded_units(
            F.sum(times(F.col("_rows"), F.col("_sal"))), F.sum(times(F.col("_rows"), F.col("_sal_n"))), 0, num_scale=2
        ).alias("_mean")
    )
    parts = F.array_sort(
        F.collect_list(
            F.when(
                F.col("_mean").isNotNull(),
                F.struct(
                    _activity_order(F.col("is_active_member")).alias("o"),
                    F.col("is_active_member").alias("flag"),
                    F.col("_mean").cast("long").cast("string").alias("text"),
                ),
            )
        )
    )
    return means.groupBy(F.col("gender_category").alias("gender")).agg(
        F.when(F.size(parts) > 0, F.array_join(F.transform(parts, lambda p: p["text"]), " , ")).alias(
            "avg_salary_active_inactive"
        )
    )


def exit_rate_by_credit_segment(t: Tables) -> DataFrame:
    """Exits per row, as a percentage, per credit band, from Excellent down to Poor."""
    score = F.col("credit_score")
    banded = t.churn.select(
        CREDIT_BANDS.label(score).alias("credit_score_segment"),
        CREDIT_BANDS.range_label(score).alias("credit_score_range"),
        "exited",
    )
    rates = banded.groupBy("credit_score_segment", "credit_score_range").agg(
        round_ratio(F.sum("exited") * F.lit(100), F.count("*"), 2).alias("exit_rate")
    )
    return rates.orderBy(CREDIT_BANDS.order_of(F.col("credit_score_segment")))


def active_long_tenure_by_region(t: Tables, tenure_over: int = 5) -> DataFrame:
    """Sum of the active flag over rows with tenure above ``tenure_over``, per region, most first."""
    ci = decode(collapse(t.customerinfo, ["geography_id"]), t.lookup("geographies"), "geography_id", "geography_id")
    ch = collapse(t.churn.where(F.col("tenure") > tenure_over), [], _active=F.sum("is_active_member"))
    joined = ci.join(ch.drop("_rows"), "customer_id")
    return (
        joined.groupBy("geography_location")
        .agg(F.sum(times(F.col("_rows"), F.col("_active"))).cast("long").alias("total_active_customer"))
        .orderBy(F.col("total_active_customer").desc())
    )


def churn_by_credit_card(t: Tables) -> DataFrame:
    """Customers, exits and exits per customer, as a percentage, for card holders and non-holders."""
    joined = decode(t.churn.select("customer_id", "has_cr_card", "exited"), t.lookup("creditcard"), "has_cr_card", "credit_id")
    counts = joined.groupBy("category").agg(
        F.count_distinct("customer_id").alias("total_customer"),
        F.sum("exited").cast("long").alias("churned_customers"),
    )
    return counts.withColumn("churn_rate", percent(F.col("churned_customers"), F.col("total_customer"), 2))


def most_common_product_count(t: Tables) -> DataFrame:
    """The product count held by the most exited customers; ties go to the smallest count."""
    counts = (
        t.churn.where(F.col("exited") == 1)
        .groupBy("num_of_products")
        .agg(F.count_distinct("customer_id").alias("num_customers"))
    )
    return counts.orderBy(F.col("num_customers").desc(), F.col("num_of_products").asc_nulls_first()).limit(1)


def joins_by_year(t: Tables) -> DataFrame:
    """Distinct customers per joining year, most first; null dates form their own row."""
    return (
        t.customerinfo.groupBy(F.year("bank_doj").alias("year"))
        .agg(F.count_distinct("customer_id").alias("total_customer"))
        .orderBy(F.col("total_customer").desc())
    )


def joins_by_month(t: Tables) -> DataFrame:
    """Distinct customers per calendar month over all years, most first."""
    return (
        t.customerinfo.groupBy(F.month("bank_doj").alias("month"))
        .agg(F.count_distinct("customer_id").alias("total_customer"))
        .orderBy(F.col("total_customer").desc())
    )


def joins_year_month_totals(t: Tables) -> DataFrame:
    """Each joining (year, month) with its month's all-years row total and its year's row total.

    Rows are counted per (year, month) first, so the two windows run over at most
    one row per month of the date span instead of over every customer row.
    """
    per_month = t.customerinfo.groupBy(
        F.year("bank_doj").alias("year"), F.month("bank_doj").alias("month")
    ).agg(F.count("customer_id").alias("_n"))
    return (
        per_month.select(
            "year",
            "month",
            F.sum("_n").over(Window.partitionBy("month")).cast("long").alias("monthly_total_customer"),
            F.sum("_n").over(Window.partitionBy("year")).cast("long").alias("yearly_total_customer"),
        )
        .orderBy(F.col("yearly_total_customer").desc(), F.col("monthly_total_customer").desc())
    )


def balance_by_product_count(t: Tables) -> DataFrame:
    """Mean balance and distinct exited customers per product count, highest mean first."""
    return (
        t.churn.where(F.col("exited") == 1)
        .groupBy("num_of_products")
        .agg(
            rounded_mean(F.col("balance"), 2, scale=2).alias("avg_balance"),
            F.count_distinct("customer_id").alias("num_customers"),
        )
        .orderBy(F.col("avg_balance").desc_nulls_last())
    )


def _exact_mean(c):
    """Mean at the widest decimal scale Spark keeps, for ranking on unrounded means."""
    return F.try_divide(F.sum(c), F.count(c))


def income_rank_by_region_gender(t: Tables) -> DataFrame:
    """Mean salary per region and gender, genders dense-ranked inside each region by the unrounded mean."""
    ci = t.customerinfo.select("gender_id", "geography_id", "estimated_salary")
    ci = decode(ci, t.lookup("gender"), "gender_id", "gender_id")
    ci = decode(ci, t.lookup("geographies"), "geography_id", "geography_id")
    means = ci.groupBy("geography_location", F.col("gender_category").alias("gender")).agg(
        rounded_mean(F.col("estimated_salary"), 2, scale=2).alias("avg_income"),
        _exact_mean(F.col("estimated_salary")).alias("_mean"),
    )
    w = Window.partitionBy("geography_location").orderBy(F.col("_mean").desc_nulls_last())
    return means.select(
        "geography_location", "gender", "avg_income", F.dense_rank().over(w).cast("int").alias("gender_rank")
    )


def tenure_by_age_bracket(t: Tables) -> DataFrame:
    """Distinct exited customers and their mean tenure per age bracket."""
    ci = collapse(t.customerinfo, [AGE_BRACKETS.label(F.col("age")).alias("age_bracket")])
    ch = collapse(t.churn.where(F.col("exited") == 1), [], _tenure=F.sum("tenure"), _tenure_n=F.count("tenure"))
    joined = ci.join(ch.drop("_rows"), "customer_id")
    # One row per (bracket, customer) after the collapse, so counting rows counts customers.
    return (
        joined.groupBy("age_bracket")
        .agg(
            F.count("*").alias("total_churn_customer"),
            round_ratio(F.sum(times(F.col("_rows"), F.col("_tenure"))), F.sum(times(F.col("_rows"), F.col("_tenure_n"))), 4).alias(
                "avg_tenure"
            ),
        )
        .orderBy("age_bracket")
    )


def _correlation(t: Tables, x: str, y: str, name: str, exited: int | None = None) -> DataFrame:
    """Pearson correlation of customer column ``x`` and account column ``y`` (4 places)."""
    ch = t.churn if exited is None else t.churn.where(F.col("exited") == exited)
    moments = pair_moments(t.customerinfo, x, ch, y, [])
    # A global aggregate over an empty join still yields its one row (of nulls).
    return moments.select(pair_correlation(moments).alias(name))


def corr_salary_balance_all(t: Tables) -> DataFrame:
    """Correlation of salary and balance over all joined rows."""
    return _correlation(t, "estimated_salary", "balance", "correlation_all_customers")


def corr_salary_balance_churned(t: Tables) -> DataFrame:
    """Correlation of salary and balance over exited customers' rows."""
    return _correlation(t, "estimated_salary", "balance", "correlation_churned_customers", exited=1)


def corr_salary_balance_retained(t: Tables) -> DataFrame:
    """Correlation of salary and balance over retained customers' rows."""
    return _correlation(t, "estimated_salary", "balance", "correlation_not_churned_customers", exited=0)


def corr_salary_credit_score(t: Tables) -> DataFrame:
    """Correlation of salary and credit score over all joined rows."""
    return _correlation(t, "estimated_salary", "credit_score", "correlation_salary_credit_score")


def credit_segment_churn_rank(t: Tables) -> DataFrame:
    """Credit bands dense-ranked by distinct exited customers, most first."""
    score = F.col("credit_score")
    counts = (
        t.churn.where(F.col("exited") == 1)
        .groupBy(
            CREDIT_BANDS.label(score).alias("credit_score_segment"),
            CREDIT_BANDS.range_label(score).alias("credit_score_range"),
        )
        .agg(F.count_distinct("customer_id").alias("churned_customers"))
    )
    # At most five rows reach this window, so its single partition is harmless.
    w = Window.orderBy(F.col("churned_customers").desc())
    return counts.withColumn("credit_rank", F.dense_rank().over(w).cast("int")).orderBy(
        "credit_rank", CREDIT_BANDS.order_of(F.col("credit_score_segment"))
    )


def age_buckets_below_avg_cards(t: Tables) -> DataFrame:
    """Age brackets whose cardholder row count is below the mean count over brackets."""
    ci = collapse(t.customerinfo, [AGE_BRACKETS.label(F.col("age")).alias("age_bucket")])
    cards = collapse(t.churn.where(F.col("has_cr_card") == 1), []).withColumnRenamed("_rows", "_cards")
    joined = ci.join(cards, "customer_id")
    # has_cr_card is 1 on every kept row, so its sum over pairs is the pair count.
    counts = joined.groupBy("age_bucket").agg(
        F.sum(F.col("_rows") * F.col("_cards")).cast("long").alias("credit_card_count"),
        F.count("*").alias("total_customers"),
    )
    # One row per bracket (at most four) reaches these windows.
    everything = Window.partitionBy()
    with_mean = counts.withColumn("_total", F.sum("credit_card_count").over(everything)).withColumn(
        "_brackets", F.count("*").over(everything)
    )
    below = with_mean.where(F.col("credit_card_count") * F.col("_brackets") < F.col("_total"))
    return below.select(
        "age_bucket",
        "credit_card_count",
        "total_customers",
        round_ratio(F.col("_total"), F.col("_brackets"), 4).alias("avg_credit_card"),
    )


def location_churn_rank(t: Tables) -> DataFrame:
    """Regions dense-ranked by distinct exited customers, then by their rounded mean balance."""
    ci = decode(collapse(t.customerinfo, ["geography_id"]), t.lookup("geographies"), "geography_id", "geography_id")
    ci = ci.groupBy("customer_id", "geography_location").agg(F.sum("_rows").alias("_rows"))
    ch = collapse(t.churn.where(F.col("exited") == 1), [], _bal=F.sum("balance"), _bal_n=F.count("balance"))
    joined = ci.join(ch.drop("_rows"), "customer_id")
    counts = joined.groupBy("geography_location").agg(
        F.count("*").alias("churned_customers"),
        round_ratio(
            F.sum(times(F.col("_rows"), F.col("_bal"))), F.sum(times(F.col("_rows"), F.col("_bal_n"))), 2, num_scale=2
        ).alias("avg_balance"),
    )
    # One row per region (a bounded lookup) reaches this window.
    w = Window.orderBy(F.col("churned_customers").desc(), F.col("avg_balance").desc_nulls_last())
    return counts.withColumn("location_rank", F.dense_rank().over(w).cast("int"))


def exit_category_counts(t: Tables) -> DataFrame:
    """Distinct customers per exit flag, the label looked up per result row instead of joined."""
    counts = t.churn.groupBy("exited").agg(F.count_distinct("customer_id").alias("total_customer"))
    label = lookup_scalar(t.exitcustomer, "exit_id", "exit_category", F.col("exited"))
    return counts.select("exited", label.alias("exit_category"), "total_customer")


def surname_suffix_activity(t: Tables, suffix: str = "on") -> DataFrame:
    """Customers whose lower-cased surname ends in ``suffix``, with their activity label."""
    ci = t.customerinfo.where(ends_with_ignoring_case(F.col("surname"), suffix)).select("customer_id", "surname")
    joined = ci.join(t.churn.select("customer_id", "is_active_member"), "customer_id")
    joined = decode(joined, t.lookup("activecustomer"), "is_active_member", "active_id")
    return joined.select("customer_id", F.col("surname").alias("last_name"), "active_category")


def balance_age_segments(t: Tables, corrected: bool = False) -> DataFrame:
    """Distinct customers per balance range and age bucket.

    By default the bands have gaps and the middle bucket tests the balance; with
    ``corrected=True`` the bands are gap-free, the buckets test age, and the rows
    come in band order.
    """
    age, balance = F.col("age"), F.col("balance")
    # Each side is reduced to its distinct (customer, band facts) before the join.
    if corrected:
        ci = t.customerinfo.select("customer_id", AGE_BUCKETS_CORRECTED.label(age).alias("age_bucket")).distinct()
        ch = t.churn.select("customer_id", BALANCE_RANGES_CORRECTED.label(balance).alias("balance_range")).distinct()
        keyed = ci.join(ch, "customer_id")
    else:
        ci = t.customerinfo.select("customer_id", age.between(18, 40).alias("_adult")).distinct()
        ch = t.churn.select(
            "customer_id",
            BALANCE_RANGES.label(balance).alias("balance_range"),
            balance.between(41, 60).alias("_mid_balance"),
        ).distinct()
        # The life-stage rules (see LIFE_STAGES), evaluated on the two pre-computed tests.
        adult, middle, old = LIFE_STAGES.labels
        stage = F.when(F.col("_adult"), F.lit(adult)).when(F.col("_mid_balance"), F.lit(middle)).otherwise(F.lit(old))
        keyed = ci.join(ch, "customer_id").select("customer_id", "balance_range", stage.alias("age_bucket"))
    counts = keyed.groupBy("balance_range", "age_bucket").agg(
        F.count_distinct("customer_id").alias("number_of_customers")
    )
    if corrected:
        counts = counts.orderBy(
            BALANCE_RANGES_CORRECTED.order_of(F.col("balance_range")), AGE_BUCKETS_CORRECTED.order_of(F.col("age_bucket"))
        )
    return counts


def balance_age_segments_corrected(t: Tables) -> DataFrame:
    """Distinct customers per gap-free balance range and age-based bucket, in band order."""
    return balance_age_segments(t, corrected=True)


# The analyses of the churn report, in report order.
REPORT = {
    "balance_by_region": balance_by_region,
    "top_salaries_in_quarter": top_salaries_in_quarter,
    "avg_products_cardholders": avg_products_cardholders,
    "churn_rate_by_gender": churn_rate_by_gender,
    "credit_score_by_exit": credit_score_by_exit,
    "salary_by_gender_activity": salary_by_gender_activity,
    "exit_rate_by_credit_segment": exit_rate_by_credit_segment,
    "active_long_tenure_by_region": active_long_tenure_by_region,
    "churn_by_credit_card": churn_by_credit_card,
    "most_common_product_count": most_common_product_count,
    "joins_by_year": joins_by_year,
    "joins_by_month": joins_by_month,
    "joins_year_month_totals": joins_year_month_totals,
    "balance_by_product_count": balance_by_product_count,
    "income_rank_by_region_gender": income_rank_by_region_gender,
    "tenure_by_age_bracket": tenure_by_age_bracket,
    "corr_salary_balance_all": corr_salary_balance_all,
    "corr_salary_balance_churned": corr_salary_balance_churned,
    "corr_salary_balance_retained": corr_salary_balance_retained,
    "corr_salary_credit_score": corr_salary_credit_score,
    "credit_segment_churn_rank": credit_segment_churn_rank,
    "age_buckets_below_avg_cards": age_buckets_below_avg_cards,
    "location_churn_rank": location_churn_rank,
    "exit_category_counts": exit_category_counts,
    "surname_suffix_activity": surname_suffix_activity,
    "balance_age_segments": balance_age_segments,
}
