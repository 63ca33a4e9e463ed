"""Writing results so that readers only ever see complete outputs.

Spark's file commit protocol already hides a half-written job: files only move into
place when the job commits. On top of that, every output here is first written to a
hidden attempt folder (a leading ``_`` makes Spark readers skip it) and then
published with one directory rename, which is atomic on HDFS and local file systems.
A rerun after a stop finds the published folder and leaves it alone, so there is
exactly one complete copy. Nothing that existed before a run is ever deleted.

Folder operations go through the Hadoop FileSystem of the session, so the same code
works on local paths, HDFS or an object store configured in Hadoop.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # FileSystem.rename would move the source into an existing folder; this one fails instead.
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(s, d, options)
    except Py4JJavaError:
        if fs.exists(d):
            return False
        raise
    return True


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a losing attempt)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that must keep files between tasks or runs write below it; it has to be
    visible to every executor, so a machine-local temporary folder is never used.
    """
    on_context = spark.sparkContext.getCheckpointDir()
    if on_context:
        return on_context
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables when the caller names no folder.

    The folder that `spark.checkpoint.dir` names or, without it, the one that was set on
    the context: not the folder that Spark makes in it for each session, so that a later
    session finds what is there. Otherwise the session's warehouse folder, which is where
    Spark itself keeps managed tables.
    """
    on_context = spark.sparkContext.getCheckpointDir()
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or (on_context and on_context.rstrip("/").rpartition("/")[0])
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def files_key(spark: SparkSession, paths: list[str]) -> str:
    """A key for the files below `paths` that changes with their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count("*"), F.sum(one)).first()
    return f"{n}-{total}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, so every later use sees the same rows.

    Uses a reliable checkpoint in the session's checkpoint folder; when none is
    set, writes a table below the output root and reads it back.
    """
    spark = df.sparkSession
    try:
        shared_dir(spark)
    except RuntimeError:
        path = f"{output_root(spark).rstrip('/')}/churnscope/_materialized/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.checkpoint()


def publish_once(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Run ``write(folder)`` into a hidden attempt folder and publish it as ``target``.

    Returns False without writing when ``target`` is already published. If another
    run publishes first, this run's attempt is removed and False is returned.
    """
    if exists(spark, target):
        return False
    parent, name = target.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempt-{name}-{uuid.uuid4().hex}"
    try:
        write(attempt)
    except Exception:
        if exists(spark, attempt):
            _remove_own(spark, attempt)
        raise
    if _rename(spark, attempt, target):
        return True
    _remove_own(spark, attempt)
    return False


def write_parquet_once(df: DataFrame, target: str) -> bool:
    """Publish ``df`` as Parquet at ``target`` unless a complete copy is already there."""
    return publish_once(df.sparkSession, target, lambda folder: df.write.parquet(folder))


# A layout by key is even enough while its fullest bucket has at most this many times the mean.
FULLEST_BUCKET = 4

# About so many rows are gathered for one task, which may keep all of them in memory.
TASK_ROWS = 1_000_000


def _bucket_sizes(df: DataFrame, key: str, buckets: int) -> tuple[int, int]:
    """Rows of `df`, and rows in its fullest bucket by `key`."""
    sizes = df.groupBy(F.pmod(F.hash(key), F.lit(buckets))).count()
    rows, fullest = sizes.agg(F.sum("count"), F.max("count")).first()
    return rows or 0, fullest or 0


def _even(rows: int, fullest: int, buckets: int) -> bool:
    # A few hundred thousand rows are no burden for one task, however they are spread.
    return fullest <= max(FULLEST_BUCKET * rows / buckets, 250_000)


def buckets_evenly(df: DataFrame, key: str, buckets: int) -> bool:
    """True if no bucket of `key` would hold far more rows than the others, as a very frequent key makes it."""
    return _even(*_bucket_sizes(df, key, buckets), buckets)


def gathered(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """`df` shuffled by `key` once, so that groups and joins by it, alone or with other columns, follow without another shuffle.

    This suits keys with few rows each, where adding up before the shuffle only makes rows wider. With
    a very frequent key, `df` stays as it is and Spark first reduces the rows where they are.
    """
    return gathered_alike(df, key=key)[0]


def gathered_alike(*frames: DataFrame, key: str = "customer_id") -> list[DataFrame]:
    """Tables to be joined by `key`, each shuffled by it once as in :func:`gathered` and into the same parts.

    Spark sizes the parts of a shuffle by their compressed bytes, and a part of narrow rows then holds
    many millions of them. So large tables get a number of parts that grows with their rows.
    """
    spark = frames[0].sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = [_bucket_sizes(df, key, buckets) for df in frames]
    if not all(_even(*size, buckets) for size in sizes):
        return list(frames)
    rows = sum(size[0] for size in sizes)
    if rows <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return [df.repartition(F.col(key)) for df in frames]
    return [df.repartition(max(buckets, -(-rows // TASK_ROWS)), key) for df in frames]


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write `df` as Parquet at `path`, hashed by `key` into one sorted file a bucket.

    Spark writes buckets only for tables of its catalog, so one is declared for the time of the
    write. Dropping it leaves the files, which any reader can also read as plain Parquet.
    """
    name = f"churnscope_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    rows.format("parquet").option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_bucketed(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> DataFrame:
    """Files of :func:`write_bucketed` as a table whose joins and groups by `key` need no shuffle."""
    name = f"churnscope_{hashlib.sha1(f'{path} {buckets}'.encode()).hexdigest()}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(name)


class VersionedTable:
    """A table stored as numbered, immutable versions under one folder.

    ``root/v00000000``, ``root/v00000001``, ... each hold a complete copy; the
    highest published number is the current table. An update writes the next
    version in a hidden attempt folder and publishes it with one rename, so a stop
    midway leaves the table either unchanged or fully updated, and readers never
    see a mixture.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return sorted(int(n[1:]) for n in list_names(self.spark, self.root) if n.startswith("v") and n[1:].isdigit())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def read(self, version: int | None = None, schema=None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no version of {self.root} is published")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(v))

    def publish(self, write: Callable[[str], None]) -> int:
        """Publish what ``write(folder)`` writes as the next version and return its number."""
        current = self.current_version()
        nxt = 0 if current is None else current + 1
        if not publish_once(self.spark, self.path(nxt), write):
            raise RuntimeError(f"version {nxt} of {self.root} was published by another run")
        return nxt

    def commit(self, df: DataFrame) -> int:
        """Publish ``df`` as the next version and return its number."""
        return self.publish(lambda folder: df.write.parquet(folder))
