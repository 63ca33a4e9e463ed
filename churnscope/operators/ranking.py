"""Order statistics that stay distributed: ranks of values, exact quantiles, top-k per group.

An exact quantile needs each value's rank inside its group. A window ordered over a
whole group would sort that group in one task, and a hot group (a region holding a
third of all rows) would then serialise the job. Here values are first counted per
(group, value) with map-side combining, then range-partitioned on (group, value) so
that a large group spans many partitions. Ranks are a prefix sum: a per-partition
total for every group (a tiny table), plus a running sum inside each
(group, partition) slice, which is bounded by the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.sources.storage import materialize


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    extra: Sequence[Column] = (),
    partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per group and distinct non-null ``value``: its ``rows``, ``below`` (the group's rows
    with a smaller value) and ``group_rows`` (the group's non-null rows).

    ``extra`` are further aggregates per (group, value), such as a sum of flags.
    ``weight`` names a column giving how many rows each input row stands for.
    """
    rows = F.sum(F.col(weight)).cast("long") if weight else F.count("*")
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(rows.alias("rows"), *extra)
    )
    n = partitions or _partitions(df)
    # Range bounds come from a sample, so a recomputed range exchange may cut slices
    # differently. Materializing (a reliable checkpoint in the shared folder) fixes the
    # slice of every (group, value) once for both branches below and for task retries.
    ranged = materialize(
        counts.repartitionByRange(n, *[F.col(g) for g in groups], F.col(value)).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_rows = ranged.groupBy(*groups, "_slice").agg(F.sum("rows").alias("_slice_rows"))
    before_slice = Window.partitionBy(*groups).orderBy("_slice")
    offsets = (
        slice_rows.withColumn("_offset", F.sum("_slice_rows").over(before_slice) - F.col("_slice_rows"))
        .withColumn("group_rows", F.sum("_slice_rows").over(Window.partitionBy(*groups)).cast("long"))
        .select(*[F.col(g).alias(f"_o_{g}") for g in groups], F.col("_slice").alias("_o_slice"), "_offset", "group_rows")
    )
    inside = Window.partitionBy(*groups, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("rows").over(inside), F.lit(0)))
    # A null group is a group too, so its keys are matched null-safely.
    on = [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups] + [F.col("_slice") == F.col("_o_slice")]
    return (
        local.join(offsets, on)
        .withColumn("below", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_slice", "_offset", "_local", "_o_slice", *[f"_o_{g}" for g in groups])
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: dict[str, float],
    small_groups: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group over non-null ``value``, as doubles.

    For n sorted values v1..vn the p-quantile sits at position 1 + (n - 1)p and is
    interpolated between its neighbours. Positions and the interpolation use exact
    decimal arithmetic (for a decimal ``value``), so the result is the double
    nearest to the exact quantile. ``probs`` maps output column to p.
    ``small_groups`` states that the number of groups is bounded (for example by a
    checked lookup), so the per-group target ranks are broadcast to the range join.
    """
    ranked = value_ranks(df, groups, value, weight=weight)
    tg = [f"_t_{g}" for g in groups]
    sizes = _group_sizes(ranked, groups)
    positions = F.array(
        *[
            F.struct(
                F.lit(name).alias("_name"),
                ((F.col("_n") - 1).cast("decimal(20,0)") * F.lit(Decimal(repr(p)))).alias("_pos"),
            )
            for name, p in probs.items()
        ]
    )
    targets = sizes.select(*tg, F.explode(positions).alias("_t")).select(*tg, "_t._name", "_t._pos")
    targets = targets.select(
        *tg,
        "_name",
        (F.col("_pos") - F.floor("_pos")).alias("_frac"),
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("_end"), (F.floor("_pos") + 1).cast("long").alias("_k")),
                F.struct(F.lit("hi").alias("_end"), (F.ceil("_pos") + 1).cast("long").alias("_k")),
            )
        ).alias("_e"),
    ).select(*tg, "_name", "_frac", "_e._end", "_e._k")
    hit = _at_ranks(ranked, targets, groups, small_groups).select(*groups, "_name", "_frac", "_end", F.col(value).alias("_v"))
    per_prob = hit.groupBy(*groups, "_name").agg(
        F.max(F.when(F.col("_end") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_end") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_frac").alias("_frac"),
    )
    interpolated = per_prob.withColumn(
        "_q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).cast("double")
    )
    return interpolated.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_q"))).alias(name) for name in probs]
    )


def nearest_rank_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: dict[str, float],
    small_groups: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Per group, for each p the smallest non-null ``value`` with at least ceil(p * n)
    of the group's n rows at or below it (rank 1 for p = 0), in ``value``'s own type.

    The result is always a value of the group, and at least (1 - p) * n rows are at
    or above it. ``weight`` names a column giving how many rows each input row stands
    for, so collapsed duplicates count in full without being expanded.
    """
    ranked = value_ranks(df, groups, value, weight=weight)
    tg = [f"_t_{g}" for g in groups]
    ranks = F.array(
        *[
            F.struct(
                F.lit(name).alias("_name"),
                F.greatest(F.lit(1), F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(repr(p))))).cast("long").alias("_k"),
            )
            for name, p in probs.items()
        ]
    )
    targets = _group_sizes(ranked, groups).select(*tg, F.explode(ranks).alias("_t")).select(*tg, "_t._name", "_t._k")
    hit = _at_ranks(ranked, targets, groups, small_groups)
    return hit.groupBy(*groups).agg(*[F.max(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in probs])


def _group_sizes(ranked: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One row per group: its key under a ``_t_`` prefix and its non-null row count ``_n``."""
    return ranked.select(*[F.col(g).alias(f"_t_{g}") for g in groups], F.col("group_rows").alias("_n")).distinct()


def _at_ranks(ranked: DataFrame, targets: DataFrame, groups: Sequence[str], small_groups: bool) -> DataFrame:
    """Rows of ``ranked`` holding the ``_k``-th row (1-based) of their group, one per target.

    ``small_groups`` states that the number of groups is bounded (for example by a
    checked lookup), so the targets are broadcast to the range join.
    """
    if small_groups:
        targets = F.broadcast(targets)
    on = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in groups]
    on += [F.col("_k") > F.col("below"), F.col("_k") <= F.col("below") + F.col("rows")]
    return ranked.join(targets, on)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``.

    Spark plans the ``row_number() <= k`` filter as a group limit on both sides of
    the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
