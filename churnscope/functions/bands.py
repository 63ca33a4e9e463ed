"""Value bands used to segment customers, as ordered first-match rules.

Each band set is a list of (label, test) pairs evaluated in order, the first test
that holds wins, and a fallback label takes everything else, nulls included. Some
of the banking rules overlap or leave gaps; they are kept exactly as specified, and a
corrected variant is offered where the written rule cannot have been meant.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BandSet:
    """Ordered first-match rules. ``rules`` hold (label, range label, test builder)."""

    rules: Sequence[tuple[str, str, Callable[..., Column]]]
    fallback: tuple[str, str]

    def label(self, *cols: Column) -> Column:
        return self._case(0, *cols)

    def range_label(self, *cols: Column) -> Column:
        return self._case(1, *cols)

    def _case(self, which: int, *cols: Column) -> Column:
        expr = None
        for rule in self.rules:
            test = rule[2](*cols)
            expr = F.when(test, F.lit(rule[which])) if expr is None else expr.when(test, F.lit(rule[which]))
        return expr.otherwise(F.lit(self.fallback[which]))

    def order_of(self, label: Column) -> Column:
        """Position of a label in rule order (fallback last), for business-order sorts."""
        labels = [r[0] for r in self.rules] + [self.fallback[0]]
        expr = None
        for i, name in enumerate(labels, start=1):
            expr = F.when(label == name, F.lit(i)) if expr is None else expr.when(label == name, F.lit(i))
        return expr.otherwise(F.lit(len(labels) + 1))

    @property
    def labels(self) -> list[str]:
        return [r[0] for r in self.rules] + [self.fallback[0]]


# Credit-score bands: label, score range label; a boundary score goes to the higher band.
CREDIT_BANDS = BandSet(
    rules=[
        ("Excellent", ">= 800 score", lambda s: s >= 800),
        ("Very good", "740-799 score", lambda s: s.between(740, 800)),
        ("Good", "670-739 score", lambda s: s.between(670, 740)),
        ("Fair", "580-669 score", lambda s: s.between(580, 670)),
    ],
    fallback=("Poor", "< 580 score"),
)

# Age brackets; the written ranges overlap at 30 and 50, which go to the lower bracket.
AGE_BRACKETS = BandSet(
    rules=[
        ("18-30", "18-30", lambda a: a.between(18, 30)),
        ("30-50", "30-50", lambda a: a.between(30, 50)),
        ("50+", "50+", lambda a: a >= 50),
    ],
    fallback=("Unknown", "Unknown"),
)

# Balance ranges as specified: whole-number bounds leave gaps, so 50000.50, negative
# and null balances all fall through to 'Very High'.
BALANCE_RANGES = BandSet(
    rules=[
        ("Very Low", "Very Low", lambda b: b.between(0, 50000)),
        ("Low", "Low", lambda b: b.between(50001, 100000)),
        ("Medium", "Medium", lambda b: b.between(100001, 150000)),
        ("High", "High", lambda b: b.between(150001, 200000)),
    ],
    fallback=("Very High", "Very High"),
)

# Life stage as specified: the second rule tests the balance, not the age.
LIFE_STAGES = BandSet(
    rules=[
        ("Adult", "Adult", lambda age, balance: age.between(18, 40)),
        ("Middle aged", "Middle aged", lambda age, balance: balance.between(41, 60)),
    ],
    fallback=("Old", "Old"),
)

# Gap-free balance ranges, upper bound inclusive; negative or null is 'Unknown'.
BALANCE_RANGES_CORRECTED = BandSet(
    rules=[
        ("Very Low", "Very Low", lambda b: b.between(0, 50000)),
        ("Low", "Low", lambda b: (b > 50000) & (b <= 100000)),
        ("Medium", "Medium", lambda b: (b > 100000) & (b <= 150000)),
        ("High", "High", lambda b: (b > 150000) & (b <= 200000)),
        ("Very High", "Very High", lambda b: b > 200000),
    ],
    fallback=("Unknown", "Unknown"),
)

# Age buckets tested on age alone; null or under 18 is 'Unknown'.
AGE_BUCKETS_CORRECTED = BandSet(
    rules=[
        ("Adult", "Adult", lambda a: a.between(18, 40)),
        ("Middle aged", "Middle aged", lambda a: a.between(41, 60)),
        ("Old", "Old", lambda a: a > 60),
    ],
    fallback=("Unknown", "Unknown"),
)
