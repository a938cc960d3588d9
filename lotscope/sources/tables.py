"""Typed table reads and versioned table writes.

Base tables live in one folder as ``<root>/<name>.parquet`` (a file or a
folder of part files).  Every read passes an explicit schema, and a table
that does not exist yet reads as an empty, typed DataFrame, so a first run
needs no bootstrap step.

Derived and updated tables are written as *versions*: each write goes to a
new sub-folder and never over the data being read.  A version becomes
visible only once the write has committed (its ``_SUCCESS`` marker exists),
so readers see either the previous table or the new one, never a mix.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotscope import schemas

_VERSION = re.compile(r"^version-(\d{12})-[0-9a-f]{8}(?:-step-(\d+))?$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read base table ``name`` under ``root`` with its explicit schema.

    A missing table is an empty DataFrame of the same schema.
    """
    schema = schema or schemas.BASE_TABLES[name]
    path = table_path(root, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_tables(
    spark: SparkSession, root: str, names: tuple[str, ...] = ("listings", "price_history", "cleaned_listings")
) -> dict[str, DataFrame]:
    """Typed reads of several base tables at once (missing ones are empty)."""
    return {name: read_table(spark, root, name) for name in names}


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int = 1000,
):
    """Read base table ``name`` under ``root`` as a stream of its Parquet files.

    A table stored as a folder streams that folder; a table stored as a
    single file streams the files of ``root`` whose name matches it.  A
    backlog is taken at most ``max_files_per_trigger`` files per micro-batch.
    """
    schema = schema or schemas.BASE_TABLES[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", str(max_files_per_trigger)
    )
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and job output tables.

    It is the session's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context).  Only a local-mode session without one gets a fresh
    temporary folder, which then also becomes its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="lotscope-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/lotscope/{job}-{uuid.uuid4().hex[:12]}"


def cluster_for_partitioned_write(df: DataFrame, partition_by: list[str], spread_by: str) -> DataFrame:
    """Range-partition rows on the partition columns plus a hash of ``spread_by``.

    Each task then holds a contiguous slice of partition values and writes
    few files, while the hash spreads a single very large partition value
    over several tasks instead of one.  ``spread_by`` must not change when a task is
    retried, as a row would then move to another task and be lost or written twice.
    """
    return df.repartitionByRange(*[F.col(c) for c in partition_by], F.xxhash64(spread_by))


class TableStore:
    """Versioned tables under one folder: ``<folder>/<table>/version-N-xxxx``.

    ``write`` adds a version numbered after the newest committed one (or with
    an explicit number, as a streaming batch does) and never deletes or
    overwrites anything.  ``read`` returns the newest committed version, or
    an empty DataFrame of the given schema when there is none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _committed(self, table: str) -> list[tuple[int, str]]:
        base = f"{self.folder}/{table}"
        found = []
        for name in _list_names(self.spark, base):
            match = _VERSION.match(name)
            if match and path_exists(self.spark, f"{base}/{name}/_SUCCESS"):
                found.append((int(match.group(1)), name))
        return sorted(found)

    def versions(self, table: str) -> dict[int, str]:
        """Path of each committed version by number; of repeated ones, any."""
        return {number: f"{self.folder}/{table}/{name}" for number, name in self._committed(table)}

    def steps(self, table: str) -> set[int]:
        """The steps whose versions of ``table`` are committed."""
        found = (_VERSION.match(name).group(2) for _, name in self._committed(table))
        return {int(step) for step in found if step}

    def latest_version(self, table: str, before: int | None = None) -> int | None:
        versions = [v for v, _ in self._committed(table) if before is None or v < before]
        return versions[-1] if versions else None

    def version_path(self, table: str, before: int | None = None) -> str | None:
        chosen = None
        for number, name in self._committed(table):
            if before is None or number < before:
                chosen = name
        return f"{self.folder}/{table}/{chosen}" if chosen else None

    def read(
        self, table: str, schema: StructType, before: int | None = None
    ) -> DataFrame:
        path = self.version_path(table, before)
        if path is None:
            return self.spark.createDataFrame([], schema)
        # Partition columns come back last from a partitioned folder; keep schema order.
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def read_parts(
        self, table: str, schema: StructType, upto: int | None = None, without: int | None = None
    ) -> DataFrame:
        """Union of every committed version up to ``upto`` but ``without`` (one folder per number).

        Used for append-style tables whose versions each hold one batch.
        """
        chosen: dict[int, str] = {}
        for number, name in self._committed(table):
            if (upto is None or number <= upto) and number != without:
                chosen[number] = name
        if not chosen:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.folder}/{table}/{name}" for name in chosen.values()]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def write_all(self, tables: dict[str, DataFrame], version: int | None = None) -> dict[str, str]:
        """Write independent tables as concurrent Spark jobs; returns their paths.

        Small report tables rarely fill a cluster on their own, so submitting
        them together keeps the executors busy.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
            futures = {
                name: pool.submit(self.write, name, df, version) for name, df in tables.items()
            }
            return {name: future.result() for name, future in futures.items()}

    def write(
        self,
        table: str,
        df: DataFrame,
        version: int | None = None,
        partition_by: list[str] | None = None,
        spread_by: str = "vin",
        step: int | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``table`` (optionally partitioned).

        ``step`` notes the step of a longer run that wrote it, which ``steps`` then lists.
        """
        if version is None:
            latest = self.latest_version(table)
            version = 0 if latest is None else latest + 1
        ending = uuid.uuid4().hex[:8] + (f"-step-{step}" if step is not None else "")
        path = f"{self.folder}/{table}/version-{version:012d}-{ending}"
        if partition_by:
            df = cluster_for_partitioned_write(df, partition_by, spread_by)
            writer = df.write.mode("errorifexists").partitionBy(*partition_by)
        else:
            writer = df.write.mode("errorifexists")
        writer.parquet(path)
        return path
