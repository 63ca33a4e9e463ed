"""Data-quality audits of the raw tables; each returns the offending rows.

Audits are side branches of a load: filters and pre-aggregated group-bys over the
raw scan. Those that count copies or versions aggregate with map-side combining,
so a row repeated a billion times costs one partial count per task, not a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.text import is_blank, parse_day_month_year
from churnscope.sources.storage import gathered, gathered_alike
from churnscope.sources.tables import Tables


def violations(df: DataFrame, cond) -> DataFrame:
    """Rows where ``cond`` holds (a null result is not a violation)."""
    return df.where(cond)


def exited_active(churn: DataFrame) -> DataFrame:
    """Account rows marked both exited and active."""
    return violations(churn, (F.col("exited") == 1) & (F.col("is_active_member") == 1))


def rows_with_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a null in any of ``columns`` (all columns by default); empty text is not null."""
    cols = list(columns) if columns is not None else df.columns
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def surname_chars(customerinfo: DataFrame, text: str = "?") -> DataFrame:
    """Surnames containing ``text``, with the 1-based character position of its first occurrence."""
    return customerinfo.where(F.contains(F.col("surname"), F.lit(text))).select(
        "surname", F.locate(text, F.col("surname")).cast("int").alias("position")
    )


def join_dates(customerinfo: DataFrame) -> DataFrame:
    """Rows whose joining-date text is missing ('missing') or unreadable as day/month/year ('invalid')."""
    raw = F.col("bank_doj")
    return customerinfo.where(parse_day_month_year(raw).isNull()).select(
        "customer_id", "bank_doj", F.when(is_blank(raw), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason")
    )


def unparsed_join_dates(customerinfo: DataFrame) -> DataFrame:
    """Whole raw rows whose joining-date text is present but does not parse: the cleaning quarantine.

    Empty or blank text is present text that does not parse, so it is quarantined;
    only a null date is not.
    """
    raw = F.col("bank_doj")
    return customerinfo.where(raw.isNotNull() & parse_day_month_year(raw).isNull())


def repeated_rows(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct rows delivered two or more times (null equals null), with their number of ``copies``."""
    return gathered(df, key).groupBy(*df.columns).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def duplicate_keys(df: DataFrame, table_name: str, key: str = "customer_id") -> DataFrame:
    """Keys holding two or more distinct rows: all ``rows`` and distinct ``versions`` per key."""
    per_row = gathered(df, key).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("rows"), F.count("*").cast("long").alias("versions")
    )
    return per_key.where(F.col("versions") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("customer_id"), "rows", "versions"
    )


def orphan_customers(customerinfo: DataFrame, churn: DataFrame) -> DataFrame:
    """Customers present in only one of the two tables, with their row count where they occur.

    Both sides are shuffled by customer once; reducing them to one row per customer
    and the full outer join follow without another shuffle.
    """
    customerinfo, churn = gathered_alike(customerinfo.select("customer_id"), churn.select("customer_id"))
    ci = customerinfo.groupBy("customer_id").agg(F.count("*").alias("_ci_rows"))
    ch = churn.groupBy("customer_id").agg(F.count("*").alias("_ch_rows"))
    both = ci.join(ch, "customer_id", "full_outer")
    return both.where(F.col("_ci_rows").isNull() | F.col("_ch_rows").isNull()).select(
        "customer_id",
        F.when(F.col("_ch_rows").isNull(), F.lit("churn")).otherwise(F.lit("customerinfo")).alias("missing_from"),
        F.coalesce("_ci_rows", "_ch_rows").cast("long").alias("rows"),
    )


def undecodable_codes(source: DataFrame, code: str, lookup: DataFrame, key: str, source_column: str) -> DataFrame:
    """Non-null codes of ``source[code]`` with no ``lookup[key]``, with their row counts."""
    codes = source.where(F.col(code).isNotNull()).groupBy(F.col(code).alias("code")).agg(
        F.count("*").cast("long").alias("rows")
    )
    keys = lookup.select(F.col(key).alias("code")).where(F.col("code").isNotNull())
    return codes.join(keys, "code", "left_anti").select(
        F.lit(source_column).alias("source_column"), F.col("code").cast("int").alias("code"), "rows"
    )


def all_duplicate_keys(raw: Tables) -> DataFrame:
    """Customers with two or more different rows in either customer-grain table."""
    return duplicate_keys(raw.customerinfo, "customerinfo").unionByName(duplicate_keys(raw.churn, "churn"))


def lookup_coverage(raw: Tables, cleaned: Tables) -> DataFrame:
    """Codes of the raw tables that the cleaned lookups cannot decode."""
    checks = [
        undecodable_codes(raw.customerinfo, "geography_id", cleaned.geographies, "geography_id", "customerinfo.geography_id"),
        undecodable_codes(raw.customerinfo, "gender_id", cleaned.gender, "gender_id", "customerinfo.gender_id"),
        undecodable_codes(raw.churn, "exited", cleaned.exitcustomer, "exit_id", "churn.exited"),
        undecodable_codes(raw.churn, "has_cr_card", cleaned.creditcard, "credit_id", "churn.has_cr_card"),
        undecodable_codes(raw.churn, "is_active_member", cleaned.activecustomer, "active_id", "churn.is_active_member"),
    ]
    return reduce(DataFrame.unionByName, checks)


def findings(df: DataFrame, checks: dict[str, Column], details: dict[str, Column] | None = None) -> DataFrame:
    """Every audit of one table in a single pass: one output row per (row, check it fails).

    ``checks`` maps a finding name to its condition (null counts as passing);
    ``details`` are extra columns computed for every flagged row. Rows failing no
    check produce nothing, so the scan is shared by all checks and only flagged rows
    are written.
    """
    tags = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda tag: tag.isNotNull(),
    )
    extra = [col.alias(name) for name, col in (details or {}).items()]
    return df.select("*", *extra, F.explode(tags).alias("finding"))


def customerinfo_findings(customerinfo: DataFrame) -> DataFrame:
    """Null columns, stray '?' in surnames and unreadable joining dates of raw customer rows."""
    raw_date = F.col("bank_doj")
    return findings(
        customerinfo,
        {
            "nulls": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in customerinfo.columns]),
            "surname_chars": F.contains(F.col("surname"), F.lit("?")),
            "join_dates": parse_day_month_year(raw_date).isNull(),
        },
        {
            "position": F.when(F.contains(F.col("surname"), F.lit("?")), F.locate("?", F.col("surname"))).cast("int"),
            "reason": F.when(parse_day_month_year(raw_date).isNull(),
                             F.when(is_blank(raw_date), F.lit("missing")).otherwise(F.lit("invalid"))),
        },
    )


def churn_findings(churn: DataFrame) -> DataFrame:
    """Null columns and exited-but-active flags of raw account rows."""
    return findings(
        churn,
        {
            "nulls": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in churn.columns]),
            "exited_active": (F.col("exited") == 1) & (F.col("is_active_member") == 1),
        },
    )
