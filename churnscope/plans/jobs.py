"""Jobs that write: cleaning into new tables, the churn report, the dashboard table.

Every job writes into a new folder and publishes it with
:func:`~churnscope.sources.storage.publish_once`, so a rerun after a stop leaves
exactly one complete output, and raw inputs are never overwritten. Each job returns
a lazy DataFrame over what it published (or a small report about it).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import audits
from churnscope.operators.cleaning import clean, clean_activecustomer, clean_churn, clean_customerinfo, rename_column
from churnscope.plans import analyses, estimates, identities, movements, profiles
from churnscope.schemas import CHURN, CLEAN_SCHEMAS, EVENT_SCHEMAS, NEWEST_VALUES, RAW_CUSTOMERINFO, RAW_SCHEMAS
from churnscope.sources.storage import (
    VersionedTable,
    buckets_evenly,
    exists,
    files_key,
    output_root,
    publish_once,
    read_bucketed,
    write_bucketed,
    write_parquet_once,
)
from churnscope.sources.tables import Tables, describe, load_cleaned, load_events, load_raw, read_declared, table_path


def run_folder(spark: SparkSession, job: str, source: str, follows_files: bool = True) -> str:
    """A stable output folder for ``job`` run on ``source``, below the session's output root.

    With ``follows_files`` each state of the source's raw tables has a folder of its own,
    so that new data gives new results. Without, as for streams, the folder stays.
    """
    name = source.rstrip("/")
    if follows_files:
        tables = [p for p in (table_path(source, t) for t in [*RAW_SCHEMAS, *EVENT_SCHEMAS]) if exists(spark, p)]
        name += files_key(spark, tables) if tables else ""
    key = hashlib.sha1(name.encode()).hexdigest()[:16]
    return f"{output_root(spark).rstrip('/')}/churnscope/{job}/{key}"


# Independent writes are submitted as concurrent Spark jobs, so small tables and
# results do not leave most of the cluster idle while they run one after another.
CONCURRENT_WRITES = 4


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _write_all(writes: dict[str, DataFrame], folder_of) -> None:
    """Write each DataFrame as Parquet to ``folder_of(name)``, several jobs at a time."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [pool.submit(lambda n=n, df=df: df.write.parquet(folder_of(n))) for n, df in writes.items()]
        for f in futures:
            f.result()


def write_cleaned_customerinfo(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Clean customerinfo into ``out``: the cleaned table plus a quarantine of unreadable dates."""
    raw = read_declared(spark, table_path(raw_folder, "customerinfo"), RAW_CUSTOMERINFO, "customerinfo")

    def write(folder: str) -> None:
        clean_customerinfo(raw).write.parquet(table_path(folder, "customerinfo"))
        audits.unparsed_join_dates(raw).write.parquet(f"{folder}/quarantine/customerinfo.parquet")

    publish_once(spark, out, write)
    return read_declared(spark, table_path(out, "customerinfo"), CLEAN_SCHEMAS["customerinfo"], "customerinfo")


def write_cleaned_churn(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Store the account table at ``out``: version 0 as delivered, version 1 with its active flags repaired.

    A rerun after a stop adds only the versions that are missing.
    """
    store = VersionedTable(spark, out)
    if store.current_version() is None:
        store.commit(read_declared(spark, table_path(raw_folder, "churn"), CHURN, "churn"))
    if store.current_version() == 0:
        store.commit(clean_churn(store.read(0, CHURN)))
    return store.read(1, CHURN)


def refresh_account_table(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Merge the account snapshots of `raw_folder` into the account table stored at `out` and return that.

    Each version holds the refreshed accounts, every customer's newest values with their times, and
    the deliveries that it has seen. A further delivery therefore adds to the earlier ones, in
    whatever order they come, and one that was seen before changes nothing. A new account table
    takes over the values from all deliveries. A version is published with one rename, so a stop
    leaves the table unchanged or fully refreshed.
    """
    store = VersionedTable(spark, out)
    inputs = {name: files_key(spark, [table_path(raw_folder, name)]) for name in ("churn", "account_snapshots")}
    version = store.current_version()
    held = lambda name: f"{store.path(version)}/{name}"
    seen = [] if version is None else spark.read.parquet(held("deliveries")).collect()
    accounts_seen = any(r.accounts == inputs["churn"] and r.latest for r in seen)
    snapshots_seen = any(r.snapshots == inputs["account_snapshots"] for r in seen)
    if not (accounts_seen and snapshots_seen):
        known = None if version is None else spark.read.schema(NEWEST_VALUES).parquet(held("newest"))
        newest = known if snapshots_seen else movements.newest_values(load_events(spark, raw_folder, "account_snapshots"), known)
        accounts = clean_churn(read_declared(spark, table_path(raw_folder, "churn"), CHURN, "churn"))
        deliveries = [(r.accounts, r.snapshots, False) for r in seen] + [(inputs["churn"], inputs["account_snapshots"], True)]

        def write(folder: str) -> None:
            newest.write.parquet(f"{folder}/newest")
            stored = spark.read.schema(NEWEST_VALUES).parquet(f"{folder}/newest")
            movements.refresh_accounts(accounts, stored).write.parquet(f"{folder}/accounts")
            spark.createDataFrame(deliveries, "accounts string, snapshots string, latest boolean").coalesce(1).write.parquet(f"{folder}/deliveries")

        version = store.publish(write)
    return spark.read.schema(CHURN).parquet(held("accounts"))


def _add_new_files(spark: SparkSession, raw_folder: str, table: str, out: str, add: Callable[[DataFrame, str | None, str], None]) -> str:
    """Bring the store at `out` up to date with the files of an event table; return its current version's folder.

    Each version lists the files that went into it. If there are others, `add(rows, before, folder)`
    writes the next version from their rows and the folder of the version before (None at first).
    What was read before is not read again, and still counts when its files are gone.
    """
    store = VersionedTable(spark, out)
    version = store.current_version()
    before = None if version is None else store.path(version)
    delivered = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(raw_folder, table))
    files = delivered.select("path", "length", "modificationTime")
    seen = files.limit(0) if before is None else spark.read.schema(files.schema).parquet(f"{before}/files")
    unseen = files.join(seen, files.columns, "left_anti")
    paths = [r.path for r in unseen.select("path").collect()]
    if before and not paths:
        return before
    rows = load_events(spark, raw_folder, table)
    rows = spark.read.schema(rows.schema).parquet(*paths) if paths else rows

    def write(folder: str) -> None:
        add(rows, before, folder)
        seen.unionByName(unseen).coalesce(1).write.parquet(f"{folder}/files")

    return store.path(store.publish(write))


def refresh_customer_sketches(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Add new files of account snapshots to the monthly customer sketches stored at `out` and return the estimates."""

    def add(rows: DataFrame, before: str | None, folder: str) -> None:
        fresh = estimates.monthly_sketches(rows)
        merged = estimates.merge_sketches(fresh.unionByName(spark.read.parquet(f"{before}/sketches"))) if before else fresh
        merged.coalesce(1).write.parquet(f"{folder}/sketches")

    held = _add_new_files(spark, raw_folder, "account_snapshots", out, add)
    return estimates.customers_by_month(spark.read.parquet(f"{held}/sketches"))


def refresh_account_history(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Add new files of account snapshots to the history stored at `out` and return its periods.

    Beside the periods, the store keeps the values of every delivery, because a late or corrected
    row can split a period at a delivery that changed nothing before.
    """

    def add(rows: DataFrame, before: str | None, folder: str) -> None:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{before}/values")) if before else rows
        movements.delivered_values(rows).write.parquet(f"{folder}/values")
        movements.account_history(spark.read.schema(rows.schema).parquet(f"{folder}/values")).write.parquet(f"{folder}/periods")

    return spark.read.parquet(f"{_add_new_files(spark, raw_folder, 'account_snapshots', out, add)}/periods")


def publish_customer_master(spark: SparkSession, raw_folder: str, accounts: DataFrame, out: str) -> DataFrame:
    """Write one trusted record per customer, with `accounts` as the refreshed account table, and return it as read back."""
    people = clean(load_raw(spark, raw_folder)).customerinfo
    write_parquet_once(identities.customer_master(people, accounts, load_events(spark, raw_folder, "exits")), out)
    return spark.read.parquet(out)


def publish_retention_targets(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Write the campaign's list of retained customers and return it as read back."""
    write_parquet_once(movements.retention_target_list(clean(load_raw(spark, raw_folder))), out)
    return spark.read.parquet(out)


def write_cleaned_activecustomer(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Drop blank keys and make the key an integer; a non-integer key fails before anything is published."""
    raw = read_declared(spark, table_path(raw_folder, "activecustomer"), RAW_SCHEMAS["activecustomer"], "activecustomer")
    write_parquet_once(clean_activecustomer(raw), table_path(out, "activecustomer"))
    return read_declared(spark, table_path(out, "activecustomer"), CLEAN_SCHEMAS["activecustomer"], "activecustomer")


# The tables that analyses join by customer.
CUSTOMER_TABLES = ("customerinfo", "churn")


def customer_buckets(spark: SparkSession, raw: Tables) -> int:
    """How many buckets by customer suit the two large tables; 0 if one customer has too many of the rows.

    A bucket is read by one task, so a very frequent customer is better left to Spark's own
    shuffles, which first reduce the rows where they are.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return buckets if all(buckets_evenly(getattr(raw, name), "customer_id", buckets) for name in CUSTOMER_TABLES) else 0


def load_clustered(spark: SparkSession, folder: str) -> Tables:
    """Cleaned tables of `folder`, the large ones read by the customer buckets that they were written in."""
    tables = load_cleaned(spark, folder)
    layout = f"{folder}/layout.parquet"
    buckets = spark.read.parquet(layout).first().buckets if exists(spark, layout) else 0
    if not buckets:
        return tables

    def bucketed(name: str) -> DataFrame:
        return read_bucketed(spark, table_path(folder, name), CLEAN_SCHEMAS[name], "customer_id", buckets)

    return tables.with_frames(**{name: (lambda name=name: bucketed(name)) for name in CUSTOMER_TABLES})


def clean_bank_tables(spark: SparkSession, raw_folder: str, out: str, by_customer: bool = False) -> DataFrame:
    """Clean all seven tables into ``out`` as one published set; report rows read and written.

    With `by_customer`, for sets that are read many times, the two large tables are written in
    buckets by customer, as :func:`load_clustered` reads them.

    The set (seven cleaned tables, the date quarantine and the findings of all audits) is written in a hidden attempt folder and published with one
    rename, so readers see all seven tables or none.
    """
    raw = load_raw(spark, raw_folder)
    cleaned = clean(raw)

    def write(folder: str) -> None:
        outputs = {table_path(folder, name): df for name, df in cleaned.frames().items()}
        buckets = customer_buckets(spark, raw) if by_customer else 0
        if buckets:
            for name in CUSTOMER_TABLES:
                write_bucketed(outputs.pop(table_path(folder, name)), table_path(folder, name), "customer_id", buckets)
            outputs[f"{folder}/layout.parquet"] = spark.range(1).select(F.lit(buckets).alias("buckets"))
        # The audits of single rows share one scan of their table and land in one findings table.
        outputs[f"{folder}/audits/customerinfo.parquet"] = audits.customerinfo_findings(raw.customerinfo)
        outputs[f"{folder}/audits/churn.parquet"] = audits.churn_findings(raw.churn)
        outputs[f"{folder}/audits/repeated_churn_rows.parquet"] = audits.repeated_rows(raw.churn)
        outputs[f"{folder}/audits/duplicate_keys.parquet"] = audits.all_duplicate_keys(raw)
        outputs[f"{folder}/audits/orphan_customers.parquet"] = audits.orphan_customers(raw.customerinfo, raw.churn)
        outputs[f"{folder}/audits/lookup_coverage.parquet"] = audits.lookup_coverage(raw, cleaned)
        _write_all(outputs, lambda path: path)
        # The quarantine is read back from the (small) findings table, not from the raw scan.
        found = spark.read.parquet(f"{folder}/audits/customerinfo.parquet")
        quarantine = found.where((F.col("finding") == "join_dates") & F.col("bank_doj").isNotNull())
        quarantine.select(*raw.customerinfo.columns).write.parquet(f"{folder}/quarantine/customerinfo.parquet")

    publish_once(spark, out, write)
    written = load_cleaned(spark, out)
    counts = []
    for name in RAW_SCHEMAS:
        rows_in = getattr(raw, name).agg(F.count("*").alias("rows_in"))
        rows_out = getattr(written, name).agg(F.count("*").alias("rows_out"))
        counts.append(rows_in.select(F.lit(name).alias("table_name"), "rows_in", F.lit(None).cast("long").alias("rows_out")))
        counts.append(rows_out.select(F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("rows_in"), "rows_out"))
    return _union(counts).groupBy("table_name").agg(
        F.max("rows_in").cast("long").alias("rows_in"), F.max("rows_out").cast("long").alias("rows_out")
    )


def rename_card_column(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """The repaired account table with has_cr_card renamed has_creditcard, written under that schema."""
    raw = read_declared(spark, table_path(raw_folder, "churn"), CHURN, "churn")
    renamed = rename_column(clean_churn(raw), "has_cr_card", "has_creditcard")
    write_parquet_once(renamed, table_path(out, "churn"))
    return spark.read.parquet(table_path(out, "churn"))


def churn_report(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Clean, then run the twenty-six analyses on the cleaned set, one published folder each.

    The large tables are shuffled by customer once, when they are written, and not again by
    every analysis that joins them.

    A rerun after a stop skips the cleaned set and every result already published,
    and redoes only the missing ones. Returns one row per analysis with the number
    of rows in its written result.
    """
    clean_bank_tables(spark, raw_folder, f"{out}/cleaned", by_customer=True)
    tables = load_clustered(spark, f"{out}/cleaned")
    # Plan every analysis first (their lookup checks run here, one by one), then
    # write the missing results as concurrent jobs.
    pending = {
        name: analysis(tables)
        for name, analysis in analyses.REPORT.items()
        if not exists(spark, f"{out}/results/{name}")
    }
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [pool.submit(write_parquet_once, df, f"{out}/results/{name}") for name, df in pending.items()]
        for f in futures:
            f.result()
    manifest = []
    for name in analyses.REPORT:
        result = spark.read.parquet(f"{out}/results/{name}")
        manifest.append(result.agg(F.count("*").cast("long").alias("result_rows")).select(
            F.lit(name).alias("analysis"), "result_rows"
        ))
    return _union(manifest)


def publish_customer_360(spark: SparkSession, raw_folder: str, out: str) -> DataFrame:
    """Write the decoded wide table for dashboards and return it as read back."""
    write_parquet_once(profiles.customer_360(clean(load_raw(spark, raw_folder))), out)
    return spark.read.parquet(out)


def clean_customerinfo_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_cleaned_customerinfo(spark, folder, run_folder(spark, "clean_customerinfo", folder))


def clean_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_cleaned_churn(spark, folder, run_folder(spark, "clean_churn", folder))


def refresh_account_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_account_table(spark, folder, run_folder(spark, "refresh_account_table", folder, follows_files=False))


def customer_sketches_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_customer_sketches(spark, folder, run_folder(spark, "customer_sketches_by_month", folder, follows_files=False))


def account_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_account_history(spark, folder, run_folder(spark, "account_history", folder, follows_files=False))


def customer_master_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_customer_master(spark, folder, refresh_account_table_job(spark, folder), run_folder(spark, "customer_master", folder))


def retention_target_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_retention_targets(spark, folder, run_folder(spark, "retention_target_list", folder))


def clean_activecustomer_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_cleaned_activecustomer(spark, folder, run_folder(spark, "clean_activecustomer", folder))


def clean_bank_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_bank_tables(spark, folder, run_folder(spark, "clean_bank_tables", folder))


def rename_card_column_job(spark: SparkSession, folder: str) -> DataFrame:
    return rename_card_column(spark, folder, run_folder(spark, "rename_card_column", folder))


def describe_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the renamed account table as written: position, name, type, nullability."""
    return describe(rename_card_column_job(spark, folder))


def churn_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_report(spark, folder, run_folder(spark, "churn_report", folder))


def customer_360_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_customer_360(spark, folder, run_folder(spark, "customer_360", folder))
