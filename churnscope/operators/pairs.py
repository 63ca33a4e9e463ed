"""Aggregates over customer-to-account pairs without materialising the pairs.

The analyses join customer rows to account rows on the customer number and count
every matching pair, so a customer delivered n times in one table and m times in
the other contributes n * m pairs. A customer (or a group of copies) holding a
large share of the rows would make that join explode and land in one task.
Instead, each side is first collapsed to one row per customer and key with its
row count and exact sums (partial aggregation before the shuffle), the collapsed
sides are joined, and pair totals are recovered by weighting: a pair sum of an
account value is ``sum(n_customer_rows * account_sum)``, a pair count is
``sum(n_customer_rows * n_account_rows)``, while extremes and distinct customers
need no weight at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.sources.storage import gathered_alike
from churnscope.sources.tables import Tables


def by_customer(t: Tables) -> Tables:
    """`t` with both customer tables shuffled by customer once, for analyses that reduce and join them by it.

    Few customers have more than one row, so reducing before the shuffle would only fill the memory.
    """
    customerinfo, churn = gathered_alike(t.customerinfo, t.churn)
    return t.with_frames(customerinfo=customerinfo, churn=churn)


def collapse(df: DataFrame, keys: Sequence[str | Column], **aggregates: Column) -> DataFrame:
    """One row per customer and ``keys``: ``_rows`` (its row count) and the named aggregates."""
    return df.groupBy("customer_id", *keys).agg(
        F.count("*").alias("_rows"), *[agg.alias(name) for name, agg in aggregates.items()]
    )


def times(count: Column, value: Column) -> Column:
    """``count * value`` kept exact: the count is widened to a decimal before multiplying."""
    return count.cast("decimal(20,0)") * value


def near_mean(total: Column, n: Column) -> Column:
    """The mean of n values, to a cent or so: a point to measure them from."""
    return (total.cast("double") / n.cast("double")).cast("decimal(18,2)")


def moved_sum(total: Column, n: Column, near: Column) -> Column:
    """Sum of (x - near), from the exact sum of x."""
    return (total - times(n, near)).cast("double")


def moved_products(products: Column, sx: Column, sy: Column, n: Column, near_x: Column, near_y: Column) -> Column:
    """Sum of (x - near_x) * (y - near_y), from exact sums."""
    return (products - near_x * sy - near_y * sx + times(n, near_x * near_y)).cast("double")


def pearson_from_sums(n, sx, sy, sxy, sxx, syy, constant_x, constant_y) -> Column:
    """Pearson correlation from exact pair sums; null for fewer than two pairs or a constant variable.

    The sums are exact decimals. They are moved to values near the means while still
    exact, so that nearly constant values lose no digits in the double arithmetic.
    """
    near_x, near_y = near_mean(sx, n), near_mean(sy, n)
    nd, sxd, syd = n.cast("double"), moved_sum(sx, n, near_x), moved_sum(sy, n, near_y)
    num = nd * moved_products(sxy, sx, sy, n, near_x, near_y) - sxd * syd
    var_x = nd * moved_products(sxx, sx, sx, n, near_x, near_x) - sxd * sxd
    var_y = nd * moved_products(syy, sy, sy, n, near_y, near_y) - syd * syd
    degenerate = (n < 2) | constant_x | constant_y
    r = F.try_divide(num, F.sqrt(var_x) * F.sqrt(var_y))
    return F.when(~degenerate & (var_x > 0) & (var_y > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_moments(ci: DataFrame, x: str, ch: DataFrame, y: str, keys: list[str]) -> DataFrame:
    """Per ``keys`` (taken from ``ci``): exact sums over complete (x, y) pairs of the customer join.

    Each side is collapsed per customer to its count, sum and sum of squares over
    non-null values, so the pairs themselves are never built.
    """
    xs = ci.where(F.col(x).isNotNull()).groupBy("customer_id", *keys).agg(
        F.count("*").alias("_nx"), F.sum(x).alias("_sx"), F.sum(F.col(x) * F.col(x)).alias("_sxx"),
        F.min(x).alias("_minx"), F.max(x).alias("_maxx"),
    )
    ys = ch.where(F.col(y).isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("_ny"), F.sum(y).alias("_sy"), F.sum(F.col(y) * F.col(y)).alias("_syy"),
        F.min(y).alias("_miny"), F.max(y).alias("_maxy"),
    )
    nx, ny = F.col("_nx"), F.col("_ny")
    return xs.join(ys, "customer_id").groupBy(*keys).agg(
        F.sum(nx * ny).alias("pairs"),
        F.sum(times(ny, F.col("_sx"))).alias("_Sx"),
        F.sum(times(nx, F.col("_sy"))).alias("_Sy"),
        F.sum(F.col("_sx") * F.col("_sy")).alias("_Sxy"),
        F.sum(times(ny, F.col("_sxx"))).alias("_Sxx"),
        F.sum(times(nx, F.col("_syy"))).alias("_Syy"),
        (F.min("_minx") == F.max("_maxx")).alias("_const_x"),
        (F.min("_miny") == F.max("_maxy")).alias("_const_y"),
    )


def pair_correlation(m: DataFrame) -> Column:
    """Pearson correlation, rounded to 4 places, from the sums of :func:`pair_moments`."""
    c = F.col
    return F.round(
        pearson_from_sums(c("pairs"), c("_Sx"), c("_Sy"), c("_Sxy"), c("_Sxx"), c("_Syy"), c("_const_x"), c("_const_y")), 4
    )
