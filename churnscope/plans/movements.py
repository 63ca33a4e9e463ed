"""Analyses of dated events: exits over time, survival, and balances from snapshot to snapshot.

Every function first reduces each side to one row per customer (or per customer and
date), so repeated deliveries and customers with many rows cost one row in the joins.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnscope.functions.bands import AGE_BRACKETS, CREDIT_BANDS
from churnscope.functions.numeric import percent, round_ratio
from churnscope.operators.lookups import decode
from churnscope.operators.rates import per_customer_flags
from churnscope.plans.profiles import churn_segment_matrix
from churnscope.schemas import CHURN
from churnscope.sources.storage import gathered_alike, materialize
from churnscope.sources.tables import Tables


def first_joining(customerinfo: DataFrame) -> DataFrame:
    """Per customer, the earliest joining date; customers without one are left out."""
    return customerinfo.groupBy("customer_id").agg(F.min("bank_doj").alias("joined")).where("joined is not null")


def memberships(customerinfo: DataFrame, exits: DataFrame) -> DataFrame:
    """Per customer, when they joined and the first exit on or after that day (null if none)."""
    customerinfo, exits = gathered_alike(customerinfo, exits)
    dates = exits.where("exit_date is not null").select("customer_id", "exit_date").distinct()
    since = F.when(F.col("exit_date") >= F.col("joined"), F.col("exit_date"))
    return first_joining(customerinfo).join(dates, "customer_id", "left").groupBy("customer_id", "joined").agg(F.min(since).alias("left"))


def monthly_churn_rate(t: Tables, exits: DataFrame) -> DataFrame:
    """Customers at the start and end of each month with a join or an exit, and the share that left."""
    events = F.array(
        F.struct(F.col("joined").alias("day"), F.lit(1).alias("ins"), F.lit(0).alias("outs")),
        F.struct(F.col("left").alias("day"), F.lit(0).alias("ins"), F.lit(1).alias("outs")),
    )
    months = (
        memberships(t.customerinfo, exits)
        .select(F.inline(events))
        .where("day is not null")
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.sum("ins").alias("joined_customers"), F.sum("outs").alias("exited_customers"))
    )
    # One row per calendar month reaches this window.
    so_far = F.sum(F.col("joined_customers") - F.col("exited_customers")).over(Window.orderBy("month"))
    return (
        months.withColumn("customers_at_end", so_far)
        .withColumn("customers_at_start", F.expr("customers_at_end - joined_customers + exited_customers"))
        .select(
            "month",
            "customers_at_start",
            "joined_customers",
            "exited_customers",
            "customers_at_end",
            percent(F.col("exited_customers"), F.col("customers_at_start"), 2).alias("churn_rate"),
        )
    )


def durations(customerinfo: DataFrame, exits: DataFrame) -> DataFrame:
    """Per customer, how many days they have been with the bank and whether they have left (gone).

    Customers who have not left are counted until the latest exit date on record.
    """
    last = exits.agg(F.max("exit_date").alias("last"))
    return (
        memberships(customerinfo, exits)
        .join(F.broadcast(last), F.col("joined") <= F.col("last"))  # a single row
        .select("customer_id", F.date_diff(F.coalesce("left", "last"), "joined").alias("days"), F.col("left").isNotNull().cast("int").alias("gone"))
    )


def _members_by_day(t: Tables, exits: DataFrame) -> DataFrame:
    """Per region and duration in days: its members with that duration, and how many of them left."""
    regions = t.customerinfo.select("customer_id", "geography_id").distinct()
    regions = decode(regions, t.lookup("geographies"), "geography_id", "geography_id").select("customer_id", "geography_location").distinct()
    return (
        durations(t.customerinfo, exits)
        .join(regions, "customer_id")
        .groupBy("geography_location", "days")
        .agg(F.count("*").alias("n"), F.sum("gone").alias("exited_customers"))
    )


def customer_survival_by_region(t: Tables, exits: DataFrame) -> DataFrame:
    """Product-limit estimate of the share still with the bank after each number of days, per region.

    Customers who have not left are counted as at risk until the latest exit date on record.
    """
    per_day = _members_by_day(t, exits)
    # One row per region and day reaches these windows.
    region = Window.partitionBy("geography_location")
    return (
        per_day.withColumn("at_risk", F.sum("n").over(region.orderBy(F.desc("days"))))
        .where("exited_customers > 0")
        .withColumn("survival", F.product(1 - F.col("exited_customers") / F.col("at_risk")).over(region.orderBy("days")))
        .select("geography_location", "days", "at_risk", "exited_customers", "survival")
    )


@F.pandas_udf(DoubleType())
def chi_square_tail(value: pd.Series) -> pd.Series:
    """The chance of at least this value in the chi-square distribution with one degree of freedom."""
    return value.map(lambda x: math.erfc(math.sqrt(x / 2)), na_action="ignore")


def survival_difference_by_region(t: Tables, exits: DataFrame) -> DataFrame:
    """Log-rank test of each region's members against all others.

    A region's expected exits are the hazard that all members together faced, summed up over the days
    that each of its own members stayed. Its number at risk only changes on its members' own
    durations, so between two of them the terms of the variance are taken from running sums.
    """
    per_day = materialize(_members_by_day(t, exits))
    # One row per duration in days reaches these windows.
    at_risk = F.sum("n").over(Window.orderBy(F.desc("days"))).cast("double")
    so_far = Window.orderBy("days")
    x, n = F.col("x"), F.col("at_risk")
    weight = F.when(n > 1, x * (n - x) / (n * (n - 1))).otherwise(0.0)
    overall = (
        per_day.groupBy("days")
        .agg(F.sum("n").alias("n"), F.sum("exited_customers").alias("x"))
        .withColumn("at_risk", at_risk)
        .select("days", F.sum(x / n).over(so_far).alias("hazard"), F.sum(weight).over(so_far).alias("linear"), F.sum(weight / n).over(so_far).alias("square"))
    )
    region = Window.partitionBy("geography_location")
    steps = per_day.join(overall, "days").withColumns(
        {
            "own_risk": F.sum("n").over(region.orderBy(F.desc("days"))).cast("double"),
            "square_step": F.col("square") - F.coalesce(F.lag("square").over(region.orderBy("days")), F.lit(0.0)),
        }
    )
    sums = steps.groupBy("geography_location").agg(
        F.sum("n").alias("customers"),
        F.sum("exited_customers").alias("exited_customers"),
        F.sum(F.col("n") * F.col("hazard")).alias("expected_exits"),
        F.sum(F.col("n") * F.col("linear")).alias("linear"),
        F.sum(F.col("own_risk") * F.col("own_risk") * F.col("square_step")).alias("square"),
    )
    variance = F.col("linear") - F.col("square")
    off = F.col("exited_customers") - F.col("expected_exits")
    # Both sums are equal where a region has all members at risk; what is left then is rounding.
    chi_square = F.when(variance > F.col("linear") * 1e-12, off * off / variance)
    return sums.select("geography_location", "customers", "exited_customers", "expected_exits", chi_square.alias("chi_square")).withColumn(
        "p_value", chi_square_tail("chi_square")
    )


def reconcile_exits(t: Tables, exits: DataFrame) -> DataFrame:
    """Customers whose exit dates, exit flags and joining dates contradict each other, one row per issue."""
    dated = (
        exits.where("exit_date is not null")
        .groupBy("customer_id")
        .agg(F.min("exit_date").alias("exit_date"), F.max("exit_date").alias("last_date"))
    )
    flagged = t.churn.where("exited = 1").select("customer_id", F.lit(True).alias("flagged")).distinct()
    issues = {
        "flag_without_date": "exit_date is null",
        "date_without_flag": "flagged is null",
        "several_dates": "exit_date < last_date",
        "before_joining": "exit_date < joined",
    }
    return (
        dated.join(flagged, "customer_id", "full")
        .join(first_joining(t.customerinfo), "customer_id", "left")
        .select("customer_id", F.explode(F.array(*(F.when(F.expr(rule), name) for name, rule in issues.items()))).alias("issue"), "exit_date")
        .where("issue is not null")
    )


def balance_change_by_snapshot(snapshots: DataFrame, exits: DataFrame) -> DataFrame:
    """Per customer and delivery after their first, the change in balance since the delivery before."""
    each = (
        snapshots.where("balance is not null")
        .groupBy("customer_id", "delivered_at")
        .agg(F.max("tenure").alias("tenure"), F.max("balance").alias("balance"))
    )
    before = F.lag("balance").over(Window.partitionBy("customer_id").orderBy("delivered_at"))
    left = exits.groupBy("customer_id").agg(F.min("exit_date").alias("exit_date"))
    return (
        each.withColumn("previous_balance", before)
        .where("previous_balance is not null")
        .join(left, "customer_id", "left")
        .select(
            "customer_id",
            "delivered_at",
            "tenure",
            "previous_balance",
            "balance",
            (F.col("balance") - F.col("previous_balance")).alias("balance_change"),
            "exit_date",
        )
    )


def balance_flow_by_region(t: Tables, snapshots: DataFrame, exits: DataFrame) -> DataFrame:
    """Per region and month, the balances that customers brought, added, withdrew and took with them on leaving."""
    snapshots, exits, customerinfo = gathered_alike(snapshots, exits, t.customerinfo)
    left = exits.groupBy("customer_id").agg(F.min("exit_date").alias("exit_date"))
    each = snapshots.where("balance is not null").groupBy("customer_id", "delivered_at").agg(F.max("balance").alias("balance"))
    each = each.join(left, "customer_id", "left").where("exit_date is null or cast(delivered_at as date) <= exit_date")
    in_time = Window.partitionBy("customer_id").orderBy("delivered_at")
    change = F.col("balance") - F.lag("balance").over(in_time)
    steps = each.select("*", change.alias("change"), F.lead("delivered_at").over(in_time).isNull().alias("last"))
    flows = {
        "first_balance": "if(change is null, balance, 0)",
        "increase": "greatest(change, 0)",
        "decrease": "greatest(-change, 0)",
        "lost_balance": "0",
    }
    moved = F.struct(F.expr("trunc(delivered_at, 'month')").alias("month"), *(F.expr(v).cast("decimal(19,2)").alias(k) for k, v in flows.items()))
    nothing = [F.lit(0).cast("decimal(19,2)").alias(k) for k in list(flows)[:3]]
    gone = F.struct(F.trunc("exit_date", "month").alias("month"), *nothing, F.col("balance").cast("decimal(19,2)").alias("lost_balance"))
    events = steps.select("customer_id", F.inline(F.array_compact(F.array(moved, F.when(F.col("last") & F.col("exit_date").isNotNull(), gone)))))
    # A customer's events of a month are added up before they meet the customer's regions.
    total = [F.coalesce(F.sum(k), F.lit(0)).cast("decimal(28,2)").alias(k) for k in flows]
    events = events.groupBy("customer_id", "month").agg(*total)
    regions = decode(customerinfo.select("customer_id", "geography_id").distinct(), t.lookup("geographies"), "geography_id", "geography_id")
    months = events.join(regions.select("customer_id", "geography_location").distinct(), "customer_id")
    months = months.groupBy("geography_location", "month").agg(*total)
    # One row per region and month reaches this window.
    net = F.expr("first_balance + increase - decrease - lost_balance")
    closing = F.sum(net).over(Window.partitionBy("geography_location").orderBy("month"))
    return months.select(
        "geography_location",
        "month",
        (closing - net).cast("decimal(28,2)").alias("opening_balance"),
        *flows,
        closing.cast("decimal(28,2)").alias("closing_balance"),
    )


def delivered_values(snapshots: DataFrame) -> DataFrame:
    """Per customer and time of delivery, the highest tenure and balance delivered then (null if none)."""
    return snapshots.groupBy("customer_id", "delivered_at").agg(F.max("tenure").alias("tenure"), F.max("balance").alias("balance"))


def account_history(values: DataFrame) -> DataFrame:
    """Periods in which a customer's known tenure and balance stay the same, from :func:`delivered_values`.

    A missing value leaves the one from before in place. The last period has no end.
    """
    in_time = Window.partitionBy("customer_id").orderBy("delivered_at")
    known = values.select("customer_id", "delivered_at", *(F.last(c, ignorenulls=True).over(in_time).alias(c) for c in ("tenure", "balance")))
    now = F.struct("tenure", "balance")
    starts = known.withColumn("_same", now.eqNullSafe(F.lag(now).over(in_time))).where(~F.col("_same"))
    return starts.select(
        "customer_id", F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(in_time).alias("valid_to"), "tenure", "balance"
    )


def newest_values(snapshots: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per customer the newest known balance and tenure, each with the time of its delivery.

    `known` is such a table from earlier deliveries. A value that arrives late does not
    replace a newer one. Of several values of the same time, the highest counts.
    """
    rows = snapshots.select("customer_id", "balance", F.col("delivered_at").alias("balance_at"), "tenure", F.col("delivered_at").alias("tenure_at"))
    rows = rows if known is None else rows.unionByName(known)

    def newest(column: str):
        return F.max(F.when(F.col(column).isNotNull(), F.struct(f"{column}_at", column))).alias(f"_{column}")

    return rows.groupBy("customer_id").agg(newest("balance"), newest("tenure")).select("customer_id", "_balance.*", "_tenure.*")


def refresh_accounts(accounts: DataFrame, newest: DataFrame) -> DataFrame:
    """`accounts` with the balance and tenure of `newest` where it has any; rows equal after that are kept once."""
    values = newest.select("customer_id", *(F.col(c).alias(f"new_{c}") for c in ("balance", "tenure")))
    fresh = {c: F.coalesce(f"new_{c}", c) for c in ("balance", "tenure")}
    return accounts.join(values, "customer_id", "left").withColumns(fresh).select(CHURN.names).distinct()


def retention_target_list(t: Tables) -> DataFrame:
    """Retained customers per segment with their balance and what of it the segment's exit rate puts at risk."""
    people = t.customerinfo.select(
        "customer_id", "geography_id", "gender_id", AGE_BRACKETS.label(F.col("age")).alias("age_bracket")
    ).distinct()
    people = decode(people, t.lookup("geographies"), "geography_id", "geography_id")
    people = decode(people, t.lookup("gender"), "gender_id", "gender_id")
    people = people.select("customer_id", "geography_location", "gender_category", "age_bracket").distinct()
    flags = per_customer_flags(t.churn, [], {"left": F.col("exited") == 1, "stayed": F.col("exited") == 0})
    accounts = (
        t.churn.groupBy("customer_id", CREDIT_BANDS.label(F.col("credit_score")).alias("credit_band"))
        .agg(F.max("balance").alias("balance"))
        .join(flags.where("stayed = 1 and left = 0"), "customer_id", "left_semi")
    )
    segment = ["geography_location", "gender_category", "age_bracket", "credit_band"]
    rates = churn_segment_matrix(t).select(*(F.col(c).alias(f"_{c}") for c in segment), "exit_rate")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in segment]
    at_risk = round_ratio(F.col("balance") * F.col("exit_rate").cast("decimal(5,2)"), F.lit(100), 2, num_scale=4)
    return people.join(accounts, "customer_id").join(rates, same).select(
        "customer_id", *segment, "balance", "exit_rate", at_risk.alias("balance_at_risk")
    )
