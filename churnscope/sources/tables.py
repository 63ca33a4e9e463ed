"""Reading the bank tables and holding them together.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. Raw tables
are read with their declared schema after checking that the stored files carry
every declared column with the declared type; Spark would otherwise fill a missing
column with nulls and carry on.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.schemas import CLEAN_SCHEMAS, EVENT_SCHEMAS, RAW_SCHEMAS

# Lookups are broadcast to every task only when they hold at most this many rows;
# larger ones are joined by shuffle like any other table.
BROADCAST_MAX_ROWS = 100_000


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif by_name[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {by_name[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


# Stored schemas and broadcast checks already made in this process, keyed by what
# they depend on (path with size and modification time, or plan and input files).
_SCHEMA_SEEN: dict[tuple, list[T.StructType]] = {}
_SMALL_SEEN: dict[tuple, bool] = {}


def _file_key(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = fs.getContentSummary(p)
    return (path, int(held.getLength()), int(held.getFileCount()), int(fs.getFileStatus(p).getModificationTime()))


# Footers are small and reading them is mostly waiting, so many are read at a time.
FOOTERS_AT_ONCE = 32


def _footer_schema(spark: SparkSession, path: str) -> str:
    """The schema in the footer of a Parquet file, read through the session's own file systems."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
    try:
        return reader.getFooter().getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def stored_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas of the Parquet files at ``path`` (read once per state of the files).

    Of several files, Spark itself looks at one footer only. Here all footers are read, and
    one file of each kind is then described by Spark. Any path that Spark can open will do.
    """
    key = _file_key(spark, path)
    if key not in _SCHEMA_SEEN:
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
        files = sorted(r.path for r in listed.collect())
        if len(files) > 1:
            with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
                examples = dict(zip(pool.map(lambda f: _footer_schema(spark, f), files), files)).values()
        else:
            examples = [path]
        _SCHEMA_SEEN[key] = [spark.read.parquet(p).schema for p in examples]
    return _SCHEMA_SEEN[key]


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read ``path`` with ``schema``, failing on a missing or mistyped column."""
    for stored in stored_schemas(spark, path):
        check_schema(stored, schema, name)
    return spark.read.schema(schema).parquet(path)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``.

    The answer is remembered for the same plan over the same state of its input files.
    """
    files = sorted(df.inputFiles())
    if len(files) > 100:
        return df.limit(max_rows + 1).count() <= max_rows
    key = (df.semanticHash(), tuple(_file_key(df.sparkSession, unquote(f)) for f in files), max_rows)
    if key not in _SMALL_SEEN:
        _SMALL_SEEN[key] = df.limit(max_rows + 1).count() <= max_rows
    return _SMALL_SEEN[key]


class Tables:
    """The seven bank tables, raw or cleaned, as lazy DataFrames.

    Each table is given as a DataFrame or as a function making one; a table is
    only read (and its schema checked) when a query first uses it.
    """

    def __init__(self, **sources):
        unknown = set(sources) - set(RAW_SCHEMAS)
        missing = set(RAW_SCHEMAS) - set(sources)
        if unknown or missing:
            raise ValueError(f"tables: unknown {sorted(unknown)}, missing {sorted(missing)}")
        self._sources = sources
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    def frames(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_SCHEMAS}

    def with_frames(self, **frames) -> Tables:
        """A new holder with some tables replaced (DataFrames or functions making them)."""
        return Tables(**{**{n: (lambda n=n: getattr(self, n)) for n in RAW_SCHEMAS}, **frames})

    def lookup(self, name: str) -> DataFrame:
        """A lookup table, hinted for broadcast once its size has been checked."""
        df = getattr(self, name)
        return F.broadcast(df) if fits_broadcast(df) else df


def _loaders(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> dict:
    return {
        name: (lambda name=name, schema=schema: read_declared(spark, table_path(folder, name), schema, name))
        for name, schema in schemas.items()
    }


def load_raw(spark: SparkSession, folder: str) -> Tables:
    """The seven raw tables of ``folder``, each read with its declared schema when first used."""
    return Tables(**_loaders(spark, folder, RAW_SCHEMAS))


def load_events(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of dated events, `exits` or `account_snapshots`, read with its declared schema."""
    return read_declared(spark, table_path(folder, name), EVENT_SCHEMAS[name], name)


def load_cleaned(spark: SparkSession, folder: str) -> Tables:
    """Seven tables written by the cleaning job, read with the cleaned schemas when first used."""
    return Tables(**_loaders(spark, folder, CLEAN_SCHEMAS))


def describe(df: DataFrame) -> DataFrame:
    """Columns of ``df`` with 1-based position, name, SQL type name and nullability."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, start=1)]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)
