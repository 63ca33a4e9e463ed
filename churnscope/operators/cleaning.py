"""Cleaning steps, each a ``DataFrame -> DataFrame`` function.

The tables are immutable Parquet, so a row update becomes a projection with a
conditional expression and a row delete becomes a filter. All steps are narrow:
they run inside the scan's stage with no shuffle, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.text import parse_day_month_year, remove_literal
from churnscope.sources.tables import Tables


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is null are kept."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, column: str, value: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``cond`` is true, leaving every other row as it is."""
    return df.withColumn(column, F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.col(column)))


def strip_text(df: DataFrame, column: str, text: str) -> DataFrame:
    """Remove every literal ``text`` from ``column``."""
    return df.withColumn(column, remove_literal(F.col(column), text))


def parse_date(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Retype day/month/year text in ``column`` to a date.

    Unreadable text becomes null, or with ``strict=True`` fails the job, naming the text.
    """
    raw = F.col(column)
    parsed = parse_day_month_year(raw)
    if strict:
        bad = raw.isNotNull() & parsed.isNull()
        parsed = F.when(bad, F.raise_error(F.concat(F.lit(f"unreadable {column}: "), raw))).otherwise(parsed)
    return df.withColumn(column, parsed)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new`` in place; fails if ``old`` is absent (Spark would ignore it)."""
    if old not in df.columns:
        raise ValueError(f"column {old!r} not found; columns are {df.columns}")
    return df.withColumnRenamed(old, new)


def to_int_strict(c: Column, what: str) -> Column:
    """Cast text to int, raising on text that does not spell an integer."""
    as_int = c.try_cast("int")
    return F.when(c.isNotNull() & as_int.isNull(), F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c))).otherwise(
        as_int
    )


def clean_customerinfo(raw: DataFrame) -> DataFrame:
    """Surnames lose every '?'; joining-date text becomes a date. Every row is kept."""
    return parse_date(strip_text(raw, "surname", "?"), "bank_doj")


def clean_churn(raw: DataFrame) -> DataFrame:
    """An exited customer cannot be an active member: set the flag to 0 on such rows."""
    return update_where(raw, (F.col("exited") == 1) & (F.col("is_active_member") == 1), "is_active_member", F.lit(0))


def clean_activecustomer(raw: DataFrame) -> DataFrame:
    """Drop rows whose key is empty text, then make the key an integer."""
    kept = delete_where(raw, F.col("active_id") == "")
    return kept.select(to_int_strict(F.col("active_id"), "active_id").alias("active_id"), "active_category")


def clean(raw: Tables) -> Tables:
    """All cleaning steps; the four other lookups pass through unchanged."""
    return raw.with_frames(
        customerinfo=lambda: clean_customerinfo(raw.customerinfo),
        churn=lambda: clean_churn(raw.churn),
        activecustomer=lambda: clean_activecustomer(raw.activecustomer),
    )
