"""Stream sources, run helpers and versioned tables written exactly once.

``VersionedTable`` is the sink used from ``foreachBatch``: micro-batch ``b``
reads the newest committed version older than ``b``, derives the next state
and writes it as version ``b`` into a fresh folder.  A batch replayed after
a failure derives the same content again, so a version is never applied
twice and nothing already written has to be removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.tables import job_output_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<data_dir>/<name>.parquet`` with the table's schema.

    A single parquet file is addressed through a one-file glob, since a
    stream source needs a folder or a pattern.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    source = path if is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def stream_dirs(spark: SparkSession, job: str, out_dir: str | None,
                checkpoint_dir: str | None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a streaming job run.

    Progress is kept inside the output folder unless told otherwise, so passing
    ``out_dir`` again resumes the job.  Progress without the output it belongs to
    would lose rows, so ``checkpoint_dir`` needs ``out_dir``.
    """
    if checkpoint_dir and not out_dir:
        raise ValueError("checkpoint_dir needs the out_dir whose progress it holds")
    out = job_output_dir(spark, job, out_dir)
    return out, checkpoint_dir or f"{out}/progress"


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now (in as many micro-batches as limits allow), then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


class VersionedTable:
    """A table kept as numbered versions under ``root``; the newest committed one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, after: int | None = None) -> Iterator[tuple[int, str]]:
        """Committed versions newer than ``after``, newest first; folders are checked one by one."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return
        found = [(int(name[2:].rsplit("-", 1)[0]), status.getPath().toString())
                 for status in fs.listStatus(p) if (name := status.getPath().getName()).startswith("v=")]
        for version, path in sorted(found, reverse=True):
            if after is not None and version <= after:
                return
            if fs.exists(_fs(self.spark, f"{path}/_SUCCESS")[1]):
                yield version, path

    def latest_version(self) -> int:
        """Newest committed version number, -1 when there is none."""
        return next((version for version, _ in self._versions()), -1)

    def latest_path(self, before: int | None = None) -> str | None:
        return next((path for version, path in self._versions() if before is None or version < before), None)

    def read(self, before: int | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.latest_path(before)
        if path is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` and return the written rows."""
        path = f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def read_all(self, schema: T.StructType | None = None, after: int | None = None) -> DataFrame | None:
        """Union of committed versions (newer than ``after``), one folder per version."""
        chosen: dict[int, str] = {}
        for version, path in self._versions(after):
            chosen.setdefault(version, path)
        if not chosen:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*chosen.values())


class PartedTable:
    """A table cut into parts by a hash of its key, of which a version writes only those it changes.

    A small list of the folder of each part is written last and commits the version.
    A new table gets as many parts as the session has shuffle partitions, so the tasks
    of an aggregation by the key write one part each; it keeps that number.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.live = VersionedTable(spark, f"{self.root}/live")

    def latest_version(self) -> int:
        """Newest committed version number, -1 when there is none."""
        return self.live.latest_version()

    def _folders(self) -> tuple[int, dict[int, str]]:
        """Number of parts, and the folder of each part that has rows."""
        listed = self.live.read()
        rows = [] if listed is None else listed.collect()
        parts = rows[0]["parts"] if rows else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return parts, {r["part"]: r["path"] for r in rows}

    def _part(self, parts: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(parts))

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Parts that the keys of ``rows`` belong to."""
        return {r[0] for r in rows.select(self._part(self._folders()[0])).distinct().collect()}

    def among(self, rows: DataFrame, parts: Collection[int]) -> DataFrame:
        """Those of ``rows`` whose keys belong to ``parts``."""
        return rows.where(self._part(self._folders()[0]).isin(*parts))

    def read(self, schema: T.StructType, only: Collection[int] | None = None) -> DataFrame:
        """Current rows, of all parts or ``only`` some."""
        paths = [path for part, path in self._folders()[1].items() if only is None or part in only]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, df: DataFrame, version: int, changed: Collection[int] | None = None) -> None:
        """Replace the ``changed`` parts (or all) by ``df``, which holds all their rows."""
        parts, folders = self._folders()
        kept = {} if changed is None else {k: v for k, v in folders.items() if k not in changed}
        folder = f"{self.root}/parts/v={version:012d}-{uuid.uuid4().hex[:8]}"
        df.withColumn("part", self._part(parts)).write.partitionBy("part").parquet(folder)
        fs, p = _fs(self.spark, folder)
        written = {int(status.getPath().getName()[5:]): status.getPath().toString()
                   for status in fs.listStatus(p) if status.isDirectory()}
        rows = [(part, parts, path) for part, path in sorted((kept | written).items())]
        self.live.write(self.spark.createDataFrame(rows, "part INT, parts INT, path STRING").coalesce(1),
                        version)


def upsert(prev: DataFrame, updates: DataFrame, keys: Sequence[str],
           keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rows of ``prev`` whose keys are not in ``updates``, plus ``updates`` (filtered by ``keep``)."""
    cond = [prev[k].eqNullSafe(updates[k]) for k in keys]
    untouched = prev.join(updates.select(*keys), cond, "left_anti")
    new_rows = keep(updates) if keep else updates
    return untouched.unionByName(new_rows.select(*prev.columns))


def fold_log(log: VersionedTable, table: PartedTable, reduce: Callable[[DataFrame], DataFrame],
             schema: T.StructType) -> DataFrame:
    """Fold the new versions of a log into a table: ``reduce(table and new versions)``.

    ``reduce`` picks rows within each key and must be associative and idempotent (a
    latest-per-key pick is), so this equals reducing the whole log.  Only parts of the
    table that the new versions touch are read and written; nothing is removed.
    """
    done, last = table.latest_version(), log.latest_version()
    if last > done:
        new = log.read_all(after=done)
        changed = table.parts_of(new)
        table.write(reduce(table.read(schema, changed).unionByName(new)), last, changed)
    return table.read(schema)
