"""Dealing documents out to shards through fixed virtual slots.

A record's hash gives it one of a few thousand slots for good. A small, versioned table maps
slots to shards. Rebalancing edits that table alone: whole slots move, and no record is hashed
anew.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int, size long, n_rows long, first_row long"


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from the hash of its key columns; nulls count as a value."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot: str = "slot", size: str = "size") -> DataFrame:
    """Bytes and rows of each slot that holds any: `slots` rows at most."""
    return records.groupBy(slot).agg(F.sum(size).alias("size"), F.count("*").alias("n_rows"))


def assign_slots(loads: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for each slot of `loads` (slot to bytes), with near equal bytes per shard.

    Slots without a place in `current`, or whose shard is gone, go to the lightest shard, largest
    first. Then single slots move from the heaviest to the lightest shard as long as that brings
    the two closer, so that an existing map changes little.
    """
    placed = {s: d for s, d in (current or {}).items() if s in loads and d < shards}
    totals, members = [0] * shards, [set() for _ in range(shards)]
    for s, d in placed.items():
        totals[d] += loads[s]
        members[d].add(s)
    heap = [(t, d) for d, t in enumerate(totals)]
    heapq.heapify(heap)
    for s in sorted(loads.keys() - placed.keys(), key=lambda s: (-loads[s], s)):
        t, d = heapq.heappop(heap)
        totals[d] = t + loads[s]
        members[d].add(s)
        heapq.heappush(heap, (totals[d], d))
    for _ in range(4 * len(loads)):
        high, low = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[high] - totals[low]
        fitting = [s for s in members[high] if 0 < loads[s] < gap]
        if not fitting:
            break
        s = min(fitting, key=lambda s: (abs(gap - 2 * loads[s]), s))
        members[high].remove(s)
        members[low].add(s)
        totals[high] -= loads[s]
        totals[low] += loads[s]
    return {s: d for d, own in enumerate(members) for s in own}


def map_rows(loads: Iterable[Sequence], shards: int, version: int, current: dict[int, int] | None = None) -> list[tuple]:
    """Rows of MAP_SCHEMA for loads (slot, size, n_rows); first_row: rows of the shard's earlier slots."""
    loads = sorted(tuple(x) for x in loads)
    shard_of = assign_slots({s: size for s, size, _ in loads}, shards, current)
    before, rows = [0] * shards, []
    for s, size, n in loads:
        rows.append((version, s, shard_of[s], size, n, before[shard_of[s]]))
        before[shard_of[s]] += n
    return rows


def store_map(spark: SparkSession, folder: str, rows: list[tuple]) -> DataFrame:
    """Write one version of the map below `folder` and read it back; an existing version is never overwritten."""
    version = rows[0][0] if rows else 1
    path = f"{folder}/version={version}"
    spark.createDataFrame([r[1:] for r in rows], MAP_SCHEMA.partition(", ")[2]).coalesce(1).write.parquet(path)
    return spark.read.schema(MAP_SCHEMA.partition(", ")[2]).parquet(path).withColumn("version", F.lit(version))


def shard_records(records: DataFrame, slot_map: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each record's shard and `row_in_shard`, its place there, gapless from 0.

    records has a column `slot`; slot_map covers its slots and holds SLOTS rows at most, so it
    is broadcast. Places are counted within a slot, then moved on by the rows of the shard's
    earlier slots: no task sees a whole shard.
    """
    place = F.row_number().over(Window.partitionBy("slot").orderBy(*order)) - 1
    own = slot_map.select("slot", "shard", "first_row")
    return (
        records.withColumn("_place", place)
        .join(F.broadcast(own), "slot")
        .withColumn("row_in_shard", F.col("first_row") + F.col("_place"))
        .drop("_place", "first_row")
    )
