"""Further churn profiles: segment exit rates, distributions, outliers and trends.

Same conventions as :mod:`churnscope.plans.analyses`: functions of the cleaned
tables, inner joins pairing every matching row, lookups broadcast after a size
check, exact half-up rounding. Distinct-customer rates go through
:func:`~churnscope.operators.rates.customer_exit_rates`, and order statistics
through :mod:`churnscope.operators.ranking`, so no hot segment is ever gathered
into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.bands import AGE_BRACKETS, BALANCE_RANGES_CORRECTED, CREDIT_BANDS
from churnscope.functions.numeric import exact_double, percent, round_ratio
from churnscope.operators.lookups import decode
from churnscope.operators.pairs import collapse, moved_products, moved_sum, near_mean, pair_correlation, pair_moments, times
from churnscope.operators.rates import customer_exit_rates, joined_exit_rates, per_customer_flags
from churnscope.operators.ranking import exact_quantiles, top_k_per_group, value_ranks
from churnscope.sources.tables import Tables


def _customers(t: Tables, *cols) -> DataFrame:
    return t.customerinfo.select("customer_id", *cols)


def _with_region(t: Tables, df: DataFrame) -> DataFrame:
    return decode(df, t.lookup("geographies"), "geography_id", "geography_id")


def _with_gender(t: Tables, df: DataFrame) -> DataFrame:
    return decode(df, t.lookup("gender"), "gender_id", "gender_id")


def churn_rate_by_region(t: Tables) -> DataFrame:
    """Distinct customers, distinct exited customers and exit rate per region."""
    customers = _with_region(t, _customers(t, "geography_id").distinct())
    return joined_exit_rates(customers, ["geography_id", "geography_location"], t.churn)


def churn_rate_by_age_bracket(t: Tables) -> DataFrame:
    """Distinct customers, distinct exited customers and exit rate per age bracket."""
    customers = _customers(t, AGE_BRACKETS.label(F.col("age")).alias("age_bracket"))
    return joined_exit_rates(customers, ["age_bracket"], t.churn)


def churn_rate_by_tenure(t: Tables) -> DataFrame:
    """Distinct customers, distinct exited customers and exit rate per year of tenure."""
    return customer_exit_rates(t.churn.select("customer_id", "tenure", "exited"), ["tenure"])


def churn_rate_by_product_count(t: Tables) -> DataFrame:
    """Distinct customers, distinct exited customers and exit rate per product count."""
    return customer_exit_rates(t.churn.select("customer_id", "num_of_products", "exited"), ["num_of_products"])


def churn_rate_by_card_and_products(t: Tables) -> DataFrame:
    """Distinct customers, distinct exited customers and exit rate per card flag and product count."""
    keys = ["has_cr_card", "num_of_products"]
    return customer_exit_rates(t.churn.select("customer_id", *keys, "exited"), keys)


def churn_rate_by_activity(t: Tables) -> DataFrame:
    """Distinct customers, distinct exited customers and exit rate per (repaired) activity flag."""
    return customer_exit_rates(t.churn.select("customer_id", "is_active_member", "exited"), ["is_active_member"])


def gender_region_churn(t: Tables) -> DataFrame:
    """Exit rate per region and gender."""
    customers = _with_gender(t, _with_region(t, _customers(t, "geography_id", "gender_id").distinct()))
    return joined_exit_rates(customers, ["geography_location", "gender_category"], t.churn)


SEGMENT = ["geography_location", "gender_category", "age_bracket", "credit_band"]


def _segment_sides(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Customers with the first three columns of SEGMENT, and account rows with the last."""
    customers = _customers(t, "geography_id", "gender_id", AGE_BRACKETS.label(F.col("age")).alias("age_bracket")).distinct()
    customers = _with_gender(t, _with_region(t, customers))
    return customers, t.churn.withColumn("credit_band", CREDIT_BANDS.label(F.col("credit_score")))


def churn_segment_matrix(t: Tables) -> DataFrame:
    """Exit rate for every region, gender, age bracket and credit band combination present."""
    customers, accounts = _segment_sides(t)
    return joined_exit_rates(customers, SEGMENT[:3], accounts, SEGMENT[3:])


def churn_segment_subtotals(t: Tables) -> DataFrame:
    """Exit rates as in :func:`churn_segment_matrix`, and for every subset of its four columns down to none.

    A column outside the subset is null. Customers can't be added up over segments, since one
    may be in several. But all customers with the same set of segments count alike at every
    level, so they are counted per set first, and only the sets are taken through the levels.
    """
    customers, accounts = _segment_sides(t)
    rows = customers.select("customer_id", *SEGMENT[:3]).distinct().join(per_customer_flags(accounts, SEGMENT[3:], {"_exited": F.col("exited") == 1}), "customer_id")
    # The join leaves a customer's few rows together and in order; the first one stands for all.
    segment = F.struct(*SEGMENT, "_exited")
    segments = F.sort_array(F.collect_list(segment).over(Window.partitionBy("customer_id")))
    sets = rows.select(segment.alias("_one"), segments.alias("_set")).where(F.col("_one").eqNullSafe(F.col("_set")[0]))
    sets = sets.groupBy("_set").agg(F.count("*").alias("_n"))
    level = F.col("_level")
    kept = {c: F.when(level.bitwiseAND(F.lit(1 << i)) != 0, F.col(c)) for i, c in enumerate(SEGMENT)}
    return (
        sets.select("_set", "_n", F.inline("_set"))
        .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(SEGMENT) - 1))))
        .withColumns(kept)
        .groupBy("_set", "_n", "_level", *SEGMENT)
        .agg(F.max("_exited").alias("_exited"))
        .groupBy("_level", *SEGMENT)
        .agg(F.sum("_n").alias("customers"), F.sum(F.col("_n") * F.col("_exited")).alias("exited_customers"))
        .select(*SEGMENT, "customers", "exited_customers", percent(F.col("exited_customers"), F.col("customers"), 2).alias("exit_rate"))
    )


def join_cohort_churn(t: Tables) -> DataFrame:
    """Exit rate of each joining cohort (year and month of joining; null dates form one cohort)."""
    customers = _customers(t, F.year("bank_doj").alias("join_year"), F.month("bank_doj").alias("join_month"))
    return joined_exit_rates(customers, ["join_year", "join_month"], t.churn)


def credit_score_histogram(t: Tables, width: int = 50) -> DataFrame:
    """Credit scores in ``width``-point bins per exit label: rows, distinct customers, share of the label."""
    joined = decode(t.churn.select("customer_id", "credit_score", "exited"), t.lookup("exitcustomer"), "exited", "exit_id")
    binned = joined.where(F.col("credit_score").isNotNull()).withColumn(
        "bin_start", (F.floor(F.col("credit_score") / width) * width).cast("int")
    )
    per_bin = binned.groupBy("exit_category", "bin_start").agg(
        F.count("*").alias("rows"), F.count_distinct("customer_id").alias("customers")
    )
    # One row per label and bin (a bounded score range) reaches this window.
    label_total = F.sum("rows").over(Window.partitionBy("exit_category"))
    return per_bin.withColumn("share", round_ratio(F.col("rows"), label_total, 6))


def churn_kpi_summary(t: Tables) -> DataFrame:
    """Headline figures: customers, exits, exit rate, balance total and means, active customers."""
    def flag(cond):
        return F.max(F.coalesce(cond, F.lit(False)).cast("int"))

    ci = collapse(t.customerinfo, [], _sal=F.sum("estimated_salary"), _sal_n=F.count("estimated_salary"))
    ch = collapse(
        t.churn, [], _bal=F.sum("balance"), _bal_n=F.count("balance"),
        _exited=flag(F.col("exited") == 1), _active=flag(F.col("is_active_member") == 1),
    ).withColumnRenamed("_rows", "_accounts")
    # One row per customer on each side; pair sums are weighted by the other side's rows.
    per_customer = ci.join(ch, "customer_id").select(
        "_exited",
        "_active",
        times(F.col("_rows"), F.col("_bal")).alias("_bal_sum"),
        times(F.col("_rows"), F.col("_bal_n")).alias("_bal_n"),
        times(F.col("_accounts"), F.col("_sal")).alias("_sal_sum"),
        times(F.col("_accounts"), F.col("_sal_n")).alias("_sal_n"),
    )
    totals = per_customer.agg(
        F.count("*").alias("customers"),
        F.coalesce(F.sum("_exited"), F.lit(0)).cast("long").alias("exited_customers"),
        F.sum("_bal_sum").alias("_bal_sum"),
        F.sum("_bal_n").alias("_bal_n"),
        F.sum("_sal_sum").alias("_sal_sum"),
        F.sum("_sal_n").alias("_sal_n"),
        F.coalesce(F.sum("_active"), F.lit(0)).cast("long").alias("active_customers"),
    )
    return totals.select(
        "customers",
        "exited_customers",
        percent(F.col("exited_customers"), F.col("customers"), 2).alias("exit_rate"),
        exact_double(F.col("_bal_sum")).alias("total_balance"),
        round_ratio(F.col("_bal_sum"), F.col("_bal_n"), 2, num_scale=2).alias("avg_balance"),
        round_ratio(F.col("_sal_sum"), F.col("_sal_n"), 2, num_scale=2).alias("avg_salary"),
        "active_customers",
    )


def customer_360(t: Tables) -> DataFrame:
    """One wide decoded table: customer rows left-joined to account rows, with every label."""
    joined = t.customerinfo.join(t.churn, "customer_id", "left")
    joined = decode(joined, t.lookup("geographies"), "geography_id", "geography_id", "left")
    joined = decode(joined, t.lookup("gender"), "gender_id", "gender_id", "left")
    joined = decode(joined, t.lookup("exitcustomer"), "exited", "exit_id", "left")
    joined = decode(joined, t.lookup("creditcard").withColumnRenamed("category", "card_category"), "has_cr_card", "credit_id", "left")
    joined = decode(joined, t.lookup("activecustomer"), "is_active_member", "active_id", "left")
    return joined.select(
        "customer_id",
        "surname",
        "age",
        "gender_id",
        "estimated_salary",
        "geography_id",
        "bank_doj",
        "credit_score",
        "tenure",
        "balance",
        "num_of_products",
        "has_cr_card",
        "is_active_member",
        "exited",
        "geography_location",
        "gender_category",
        "exit_category",
        "card_category",
        "active_category",
        F.year("bank_doj").alias("join_year"),
        AGE_BRACKETS.label(F.col("age")).alias("age_bracket"),
        CREDIT_BANDS.label(F.col("credit_score")).alias("credit_band"),
    )


def monthly_join_running_total(t: Tables) -> DataFrame:
    """Distinct customers joining each month, with the running total of joins to date."""
    # Grouping first and dropping the null-date group afterwards parses each date once.
    per_month = (
        t.customerinfo.groupBy(F.year("bank_doj").alias("join_year"), F.month("bank_doj").alias("join_month"))
        .agg(F.count_distinct("customer_id").alias("joins"))
        .where(F.col("join_year").isNotNull())
    )
    # One row per month of the date span reaches this window.
    to_date = Window.orderBy("join_year", "join_month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("running_total", F.sum("joins").over(to_date).cast("long")).orderBy(
        "join_year", "join_month"
    )


def joins_year_over_year(t: Tables) -> DataFrame:
    """Distinct customers joining per year, with the change against the calendar year before."""
    per_year = (
        t.customerinfo.groupBy(F.year("bank_doj").alias("year"))
        .agg(F.count_distinct("customer_id").alias("total_customer"))
        .where(F.col("year").isNotNull())
    )
    # One row per year reaches this window; the previous row counts only if it is the year before.
    by_year = Window.orderBy("year")
    previous = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("total_customer").over(by_year))
    with_previous = per_year.withColumn("previous_total", previous)
    change = F.col("total_customer") - F.col("previous_total")
    return with_previous.select(
        "year",
        "total_customer",
        "previous_total",
        round_ratio(change * F.lit(100), F.col("previous_total"), 2).alias("change_pct"),
    ).orderBy("year")


def _region_balances(t: Tables) -> DataFrame:
    """Distinct (customer, region, balance, exited) of the joined rows, with ``_w`` pairs behind each."""
    customers = _with_region(t, collapse(t.customerinfo, ["geography_id"]))
    customers = customers.groupBy("customer_id", "geography_location").agg(F.sum("_rows").alias("_rows"))
    accounts = collapse(t.churn, ["balance", "exited"]).withColumnRenamed("_rows", "_copies")
    joined = customers.join(accounts, "customer_id")
    return joined.select(
        "customer_id", "geography_location", "balance", "exited", (F.col("_rows") * F.col("_copies")).alias("_w")
    )


def top_balances_per_region(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest balance in each region; ties go to the smaller number."""
    customers = _with_region(t, _customers(t, "geography_id").distinct()).select("customer_id", "geography_location")
    highest = t.churn.where(F.col("balance").isNotNull()).groupBy("customer_id").agg(F.max("balance").alias("balance"))
    best = customers.join(highest, "customer_id").groupBy("geography_location", "customer_id").agg(
        F.max("balance").alias("balance")
    )
    top = top_k_per_group(best, ["geography_location"], [F.col("balance").desc(), F.col("customer_id").asc()], k, "balance_rank")
    return top.select("geography_location", F.col("balance_rank").cast("int").alias("balance_rank"), "customer_id", "balance")


def _region_stats(rows: DataFrame) -> DataFrame:
    """Per region over weighted non-null balances: pair count, exact sum, mean and population deviation."""
    w, b = F.col("_w"), F.col("balance")
    stats = rows.where(b.isNotNull()).groupBy("geography_location").agg(
        F.sum(w).alias("_n"), F.sum(times(w, b)).alias("_sum"), F.sum(times(w, b * b)).alias("_sq")
    )
    n, total, near = F.col("_n"), F.col("_sum"), near_mean(F.col("_sum"), F.col("_n"))
    beyond = moved_sum(total, n, near) / n.cast("double")
    variance = moved_products(F.col("_sq"), total, total, n, near, near) / n.cast("double") - beyond * beyond
    return stats.withColumn("_mean", near.cast("double") + beyond).withColumn("_sd", F.sqrt(F.greatest(variance, F.lit(0.0))))


def balance_outliers_by_region(t: Tables, threshold: float = 3.0) -> DataFrame:
    """Account rows more than ``threshold`` population standard deviations from their region's mean."""
    rows = _region_balances(t)
    scored = rows.where(F.col("balance").isNotNull()).join(_region_stats(rows), "geography_location")
    gap = F.col("balance").cast("double") - F.col("_mean")
    outliers = scored.where((F.col("_sd") > 0) & (F.abs(gap) > F.lit(threshold) * F.col("_sd")))
    return outliers.select(
        "customer_id", "geography_location", "balance", F.round(gap / F.col("_sd"), 4).alias("z_score")
    ).distinct()


def high_value_churners(t: Tables) -> DataFrame:
    """Exited customers whose balance is above their region's mean balance over all its rows."""
    rows = _region_balances(t)
    scored = rows.where((F.col("exited") == 1) & F.col("balance").isNotNull()).join(_region_stats(rows), "geography_location")
    # balance > sum / n, compared exactly as balance * n > sum.
    above = scored.where(times(F.col("_n"), F.col("balance")) > F.col("_sum"))
    return above.select(
        "customer_id",
        "geography_location",
        "balance",
        round_ratio(F.col("_sum"), F.col("_n"), 2, num_scale=2).alias("region_avg_balance"),
    ).distinct()


def corr_salary_balance_by_region(t: Tables) -> DataFrame:
    """Salary and balance correlation within each region, with the number of complete pairs."""
    customers = _with_region(t, _customers(t, "geography_id", "estimated_salary")).select(
        "customer_id", "geography_location", "estimated_salary"
    )
    moments = pair_moments(customers, "estimated_salary", t.churn, "balance", ["geography_location"])
    # Regions whose joined rows hold no complete pair still appear, with 0 pairs.
    present = (
        customers.select("customer_id", "geography_location").distinct()
        .join(t.churn.select("customer_id").distinct(), "customer_id")
        .select("geography_location").distinct()
    )
    return present.join(moments, "geography_location", "left").select(
        "geography_location",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        pair_correlation(moments).alias("correlation"),
    )


def balance_decile_churn(t: Tables) -> DataFrame:
    """Exit rate across balance deciles: decile 1 + floor(10 * rows below / n), ties sharing a decile."""
    ranked = value_ranks(
        t.churn.select("balance", "exited"), [], "balance", extra=[F.sum("exited").alias("_exits")]
    )
    n = F.col("group_rows").cast("decimal(38,0)")
    ten_below = F.col("below").cast("decimal(38,0)") * F.lit(10)
    decile = (F.lit(1) + (ten_below - F.pmod(ten_below, n)) / n).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        percent(F.sum("_exits"), F.sum("rows"), 2).alias("exit_rate"),
    )


def balance_quartiles_by_region(t: Tables) -> DataFrame:
    """Exact quartiles of balance per region, interpolated linearly between neighbours."""
    rows = _region_balances(t).select("geography_location", "balance", "_w")
    return exact_quantiles(rows, ["geography_location"], "balance", {"p25": 0.25, "median": 0.5, "p75": 0.75}, weight="_w")


def churn_rate_by_balance_range(t: Tables) -> DataFrame:
    """Distinct customers, exited customers and exit rate per gap-free balance range, in band order."""
    ranged = t.churn.withColumn("balance_range", BALANCE_RANGES_CORRECTED.label(F.col("balance")))
    rates = customer_exit_rates(ranged.select("customer_id", "balance_range", "exited"), ["balance_range"])
    return rates.orderBy(BALANCE_RANGES_CORRECTED.order_of(F.col("balance_range")))


def churn_rate_by_salary_band(t: Tables, width: int = 25_000) -> DataFrame:
    """Distinct customers, exited customers and exit rate per ``width``-wide estimated-salary band."""
    band = (F.floor(F.col("estimated_salary") / width) * width).cast("long").alias("salary_band_start")
    rates = joined_exit_rates(_customers(t, band), ["salary_band_start"], t.churn)
    return rates.orderBy(F.col("salary_band_start").asc_nulls_first())
