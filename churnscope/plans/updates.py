"""In-place updates of stored tables, as atomic new versions.

Parquet files cannot be changed in place, so a stored table is a
:class:`~churnscope.sources.storage.VersionedTable`: an update computes the whole
next version from the current one (a narrow projection, no shuffle) and publishes
it with one rename. A stop midway leaves the table unchanged; readers always see
one complete version. The changed rows are reported from the previous version,
which stays immutable, so the report can be re-read at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.text import remove_literal
from churnscope.operators.cleaning import clean_churn, strip_text
from churnscope.plans.jobs import run_folder
from churnscope.schemas import CHURN, RAW_CUSTOMERINFO
from churnscope.sources.storage import VersionedTable
from churnscope.sources.tables import read_declared, table_path


def _update(table: VersionedTable, schema, cond: Column, change) -> tuple[DataFrame, bool]:
    """Apply ``change`` if any row meets ``cond``; returns the pre-update rows meeting it."""
    version = table.current_version()
    if version is None:
        raise FileNotFoundError(f"no version of {table.root} is published")
    before = table.read(version, schema=schema)
    hits = before.where(cond)
    if hits.limit(1).count() == 0:
        return hits, False
    table.commit(change(before))
    return hits, True


def apply_flag_repair(spark: SparkSession, store: str) -> DataFrame:
    """Set is_active_member to 0 on exited, active rows of the stored account table.

    Returns the changed rows (repeats included) as they are after the change; a
    second run finds nothing to change, writes nothing and returns no rows.
    """
    cond = (F.col("exited") == 1) & (F.col("is_active_member") == 1)
    hits, _ = _update(VersionedTable(spark, store), CHURN, cond, clean_churn)
    return hits.withColumn("is_active_member", F.lit(0).cast("int"))


def strip_surname(spark: SparkSession, store: str, text: str = "?") -> DataFrame:
    """Remove every ``text`` from surnames of the stored customer table.

    Returns customer_id, old_surname and new_surname for each changed row; a
    surname made only of ``text`` becomes empty text.
    """
    cond = F.contains(F.col("surname"), F.lit(text))
    hits, _ = _update(VersionedTable(spark, store), RAW_CUSTOMERINFO, cond, lambda df: strip_text(df, "surname", text))
    return hits.select(
        "customer_id", F.col("surname").alias("old_surname"), remove_literal(F.col("surname"), text).alias("new_surname")
    )


def _stored(spark: SparkSession, folder: str, table: str, schema) -> str:
    """The store that belongs to a raw table of ``folder``; the first run fills it with the table as delivered."""
    store = VersionedTable(spark, run_folder(spark, f"stored_{table}", folder))
    if store.current_version() is None:
        store.commit(read_declared(spark, table_path(folder, table), schema, table))
    return store.root


def apply_flag_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    return apply_flag_repair(spark, _stored(spark, folder, "churn", CHURN))


def strip_surname_job(spark: SparkSession, folder: str) -> DataFrame:
    return strip_surname(spark, _stored(spark, folder, "customerinfo", RAW_CUSTOMERINFO))
