"""Structured Streaming versions of the cleaning, monitoring and quarantine jobs.

Sources are file streams over the raw tables (new Parquet files are new batches).
Every job keeps its progress and state in a checkpoint folder, and writes either
through Spark's file sink (exactly once, tracked in the sink's metadata log) or
through ``foreachBatch`` into one published folder per batch id, so a replayed
batch after a failure republishes nothing. Nothing is dropped for lateness: the
jobs use no watermark, and their state (keys seen so far) lives in the state
store, partitioned by key across the shuffle partitions. Only the match of exits
with snapshots keeps the rows themselves, as files beside its progress.

For very large key sets, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
which keeps state on local disk instead of the executor heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.functions.numeric import percent
from churnscope.operators.audits import unparsed_join_dates
from churnscope.operators.cleaning import clean_churn, clean_customerinfo
from churnscope.operators.lookups import decode
from churnscope.sources.storage import publish_once, write_parquet_once
from churnscope.sources.tables import check_schema, table_path

# Raw columns that must be present and a 0/1 flag, for the account quarantine.
CHURN_COLUMNS = ["customer_id", "credit_score", "tenure", "balance", "num_of_products", "has_cr_card", "is_active_member", "exited"]
CHURN_FLAGS = ["has_cr_card", "is_active_member", "exited"]


def raw_stream(
    spark: SparkSession, folder: str, table: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder`` with its declared schema.

    ``folder`` may hold other tables; only files named ``<table>.parquet`` (or the
    part files of a folder of that name) are picked up.
    """
    check_schema(spark.read.parquet(table_path(folder, table)).schema, schema, table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, table_path(folder, table)):
        return reader.parquet(table_path(folder, table))
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def _changelog_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write each batch's updated rows into ``path/batch_id=<n>``, published once per batch id."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_once(batch.sparkSession, f"{path}/batch_id={batch_id}", lambda folder: batch.write.parquet(folder))

    return (
        df.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current result of a changelog: for each key, its row from the latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def clean_customerinfo_stream(
    source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Append cleaned customer rows to ``out/customerinfo``; unreadable dates also go to ``out/quarantine``."""
    trigger = trigger or {"availableNow": True}
    return [
        _file_sink(clean_customerinfo(source), f"{out}/customerinfo", f"{checkpoint}/customerinfo", trigger),
        _file_sink(unparsed_join_dates(source), f"{out}/quarantine", f"{checkpoint}/quarantine", trigger),
    ]


def customer_regions(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct (customer, region id, region name) pairs: the static side of the region stream.

    Collapsing re-sent customer rows first keeps a customer delivered many times
    from multiplying every account row that arrives for it. Persist the result for
    the life of the stream so each micro-batch joins against it without a rescan.
    """
    pairs = customers.select("customer_id", "geography_id").distinct()
    return decode(pairs, regions, "geography_id", "geography_id")


def churn_rate_by_region_stream(
    accounts: DataFrame, regions_of_customers: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-region customers, exited customers and exit rate current as account rows arrive.

    Each repaired account row is joined to the static (customer, region) pairs of
    :func:`customer_regions`, then tagged once as a customer and once more if it
    shows an exit. Deduplicating (region, customer, tag) keeps exact distinct counts
    across batches.
    """
    trigger = trigger or {"availableNow": True}
    rows = clean_churn(accounts).select("customer_id", "exited").join(regions_of_customers, "customer_id")
    tags = F.explode(F.array(F.lit("customer"), F.when(F.col("exited") == 1, F.lit("exited")))).alias("tag")
    tagged = rows.select("geography_id", "geography_location", "customer_id", tags).where(F.col("tag").isNotNull())
    counts = (
        tagged.dropDuplicates(["geography_id", "geography_location", "customer_id", "tag"])
        .groupBy("geography_id", "geography_location")
        .agg(
            F.sum((F.col("tag") == "customer").cast("long")).alias("customers"),
            F.sum((F.col("tag") == "exited").cast("long")).alias("exited_customers"),
        )
        .withColumn("exit_rate", percent(F.col("exited_customers"), F.col("customers"), 2))
    )
    return _changelog_sink(counts, out, checkpoint, trigger)


def monthly_joins_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows and distinct customers per joining month, updated as customer records arrive.

    A record is added to its own month however late it arrives. Rows are counted
    as they come; customers are counted once per month through a deduplicated branch.
    """
    trigger = trigger or {"availableNow": True}
    dated = clean_customerinfo(source).where(F.col("bank_doj").isNotNull()).select(
        F.year("bank_doj").alias("join_year"), F.month("bank_doj").alias("join_month"), "customer_id"
    )
    every_row = dated.withColumn("tag", F.lit("row"))
    first_per_customer = dated.dropDuplicates(["join_year", "join_month", "customer_id"]).withColumn("tag", F.lit("customer"))
    counts = (
        every_row.unionByName(first_per_customer)
        .groupBy("join_year", "join_month")
        .agg(
            F.sum((F.col("tag") == "row").cast("long")).alias("rows"),
            F.sum((F.col("tag") == "customer").cast("long")).alias("customers"),
        )
    )
    return _changelog_sink(counts, out, checkpoint, trigger)


def dedup_customerinfo_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each distinct raw customer record downstream once (all columns equal, null equal to null)."""
    trigger = trigger or {"availableNow": True}
    return _file_sink(source.dropDuplicates(source.columns), out, checkpoint, trigger)


def exit_alerts_stream(
    source: DataFrame, out: str, checkpoint: str, threshold: float = 100_000, trigger: dict | None = None
) -> StreamingQuery:
    """One alert per customer whose account row shows an exit with a balance of at least ``threshold``."""
    trigger = trigger or {"availableNow": True}
    qualifying = source.where((F.col("exited") == 1) & (F.col("balance") >= F.lit(threshold)))
    alerts = qualifying.dropDuplicates(["customer_id"]).select("customer_id", "balance")
    return _file_sink(alerts, out, checkpoint, trigger)


def exit_snapshots_stream(
    exits: DataFrame, snapshots: DataFrame, out: str, checkpoint: str, days: int = 180, trigger: dict | None = None
) -> StreamingQuery:
    """Append each exit with each balance delivered on its day or at most `days` days before, once both have arrived.

    Either side may come first and however late. A state store would hold every row in memory,
    so the rows of each batch are kept as files below `checkpoint` instead, and joined there with
    those of earlier batches. Time is cut into spans of more than `days` days. An exit looks into
    the one or two spans that its days touch, so a batch concerns only some spans and customers.
    """
    span = lambda day: F.floor(F.unix_date(day) / F.lit(days + 1)).alias("span")
    spans = F.array_distinct(F.array(span(F.date_sub("exit_date", days)), span(F.col("exit_date"))))
    day = F.col("delivered_at").cast("date")
    left = exits.where("exit_date is not null").select("customer_id", "exit_date", F.explode(spans).alias("span"))
    right = snapshots.where("balance is not null").select("customer_id", "delivered_at", "balance", span(day))
    arrived = f"{checkpoint}/arrived"

    def match(batch: DataFrame, batch_id: int) -> None:
        spark, place = batch.sparkSession, ["customer_id", "span"]
        publish_once(spark, f"{arrived}/batch_id={batch_id}", lambda folder: batch.write.partitionBy("span").parquet(folder))
        schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(schema).parquet(arrived).where(F.col("batch_id") <= batch_id)
        if batch_id:
            rows = rows.join(rows.where(F.col("batch_id") == batch_id).select(*place).distinct(), place, "left_semi")
        # A row that was sent again belongs to its first batch, so each match is written once.
        gone = rows.where("exit_date is not null").groupBy(*place, "exit_date").agg(F.min("batch_id").alias("gone_in"))
        held = rows.where("balance is not null").groupBy(*place, "delivered_at", "balance").agg(F.min("batch_id").alias("held_in"))
        near = held.join(gone, place).where(day.between(F.date_sub("exit_date", days), F.col("exit_date")))
        new = near.where(F.greatest("gone_in", "held_in") == batch_id).select("customer_id", "exit_date", "delivered_at", "balance")
        write_parquet_once(new, f"{out}/batch_id={batch_id}")

    return (
        left.unionByName(right, allowMissingColumns=True)
        .writeStream.foreachBatch(match)
        .option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def balance_drops(exit_snapshots: DataFrame) -> DataFrame:
    """Per exit whose latest balance is below its earliest, both and their difference.

    `exit_snapshots` is what :func:`exit_snapshots_stream` has written so far. Of several balances
    of the same time, the highest counts.
    """
    ends = exit_snapshots.groupBy("customer_id", "exit_date").agg(
        (-F.min(F.struct("delivered_at", -F.col("balance")))["col2"]).cast("decimal(18,2)").alias("first_balance"),
        F.max(F.struct("delivered_at", "balance"))["balance"].alias("last_balance"),
    )
    return ends.where("last_balance < first_balance").withColumn("balance_drop", F.col("first_balance") - F.col("last_balance"))


def quarantine_reason():
    """'null_value' if any column is null, else 'bad_flag' if a flag is not 0 or 1, else null."""
    any_null = F.lit(False)
    for c in CHURN_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    bad_flag = F.lit(False)
    for c in CHURN_FLAGS:
        bad_flag = bad_flag | ~F.col(c).isin(0, 1)
    return F.when(any_null, F.lit("null_value")).when(bad_flag, F.lit("bad_flag"))


def quarantine_churn_stream(
    source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Valid account rows, repaired, go to ``out/churn``; invalid ones, with a reason, to ``out/quarantine``."""
    trigger = trigger or {"availableNow": True}
    reasoned = source.withColumn("reason", quarantine_reason())
    valid = clean_churn(reasoned.where(F.col("reason").isNull()).drop("reason"))
    invalid = reasoned.where(F.col("reason").isNotNull())
    return [
        _file_sink(valid, f"{out}/churn", f"{checkpoint}/churn", trigger),
        _file_sink(invalid, f"{out}/quarantine", f"{checkpoint}/quarantine", trigger),
    ]


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their sources; re-raise the first failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
