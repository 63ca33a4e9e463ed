"""Decoding codes to labels through the small lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner") -> DataFrame:
    """Join ``dim`` on ``fact[fact_key] = dim[dim_key]`` and drop ``dim_key``.

    ``dim`` should come from ``Tables.lookup`` so that it is broadcast only after
    its size was checked; the fact side then streams through without a shuffle.
    With ``how='inner'`` codes the lookup lacks drop out, with ``'left'`` they keep
    a null label.
    """
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], how)
    return joined.drop(dim[dim_key])


def lookup_scalar(dim: DataFrame, dim_key: str, value: str, outer_key: Column) -> Column:
    """Correlated scalar lookup: the ``value`` of the one ``dim`` row whose key equals ``outer_key``.

    Null when no row matches; the query fails at run time if two rows match.
    """
    return dim.where(F.col(dim_key) == outer_key.outer()).select(value).scalar()
