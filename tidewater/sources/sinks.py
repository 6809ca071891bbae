"""Where jobs write: curated snapshot tables, staging tables, new output tables and views.

All writes go to folders below the cluster's shared checkpoint location
(``spark.checkpoint.dir``) unless the caller names a target. Nothing here ever
overwrites or deletes a path it did not create in the same call: a new version of
a table is a new folder, and a small commit log says which folder is current.
That keeps reruns and retried micro-batches safe, and never reads and writes the
same files in one job.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

SEQUENCE = "_sequence"
_PART = "_part"
_ATTEMPT = "_attempt"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; required for job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the scratch root (not created until written)."""
    return f"{scratch_root(spark)}/tidewater/{label}-{uuid.uuid4().hex}"


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that must not exist yet and return a reader of it.

    ``errorifexists`` makes an accidental write over an existing table (including
    the input of this very job) fail instead of deleting data.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class SnapshotTable:
    """A keyed table kept as immutable, partition-scoped versions plus a commit log.

    The table is split into partitions by ``partition``, an integer expression
    over its columns chosen so that one key always lands in one partition (for
    example the month of ``date`` for a (location, date) key). ``merge(batch,
    sequence)`` rewrites only the partitions that ``batch`` touches: it combines
    their version committed before ``sequence`` with the batch rows through
    ``combine`` and commits the result as their version for ``sequence``. Other
    partitions keep their folders, so a small late batch costs a small rewrite.

    Because the previous version is chosen by sequence number rather than "the
    newest", a retried batch (for example a micro-batch replayed after a
    failure) recomputes exactly the same version: no batch is lost or applied
    twice. Nothing is ever overwritten or deleted.

    Layout::

        root/versions/<sequence>-<attempt>/_part=<p>/   parquet files of partition p
        root/_commits/                                   JSON rows (sequence, part, path)
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame],
        columns: list[str] | None = None,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.combine = combine
        self.columns = columns
        self.partition = partition

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    @property
    def checkpoint(self) -> str:
        """Progress folder for a streaming query that feeds this table."""
        return f"{self.root}/_progress"

    def _manifest(self, before: int | None = None) -> dict[int, str]:
        """Folder of each partition's newest version committed before ``before``."""
        current: dict[int, tuple[int, str]] = {}
        for r in _read_commit_log(self.spark, self.commit_log, "sequence long, part long, path string"):
            if before is None or r.sequence < before:
                if r.part not in current or (r.sequence, r.path) > current[r.part]:
                    current[r.part] = (r.sequence, r.path)
        return {part: path for part, (_, path) in current.items()}

    def next_sequence(self) -> int:
        rows = _read_commit_log(self.spark, self.commit_log, "sequence long, part long, path string")
        return max((r.sequence for r in rows), default=-1) + 1

    def read(
        self, with_sequence: bool = False, before: int | None = None, parts: list[int] | None = None
    ) -> DataFrame | None:
        """The table as committed before sequence ``before`` (default: now), only partitions ``parts`` if given."""
        manifest = self._manifest(before)
        paths = sorted(path for part, path in manifest.items() if parts is None or part in parts)
        if not paths:
            return None
        df = self.spark.read.parquet(*paths)
        return df if with_sequence else df.drop(SEQUENCE)

    def _part(self) -> Column:
        return (self.partition if self.partition is not None else F.lit(0)).cast("long")

    def merge_with(
        self,
        batch: DataFrame,
        sequence: int,
        build: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> DataFrame | None:
        """Rewrite the partitions ``batch`` touches as ``build(previous rows, batch rows)``.

        ``previous rows`` are the touched partitions' rows before ``sequence``
        (None if there are none); ``batch rows`` carry the sequence column. The
        touched partition numbers are collected to the driver: there are at
        most as many as the table has partitions.
        """
        tagged = batch.withColumn(SEQUENCE, F.lit(sequence).cast("long"))
        touched = sorted(r[0] for r in tagged.select(self._part().alias(_PART)).distinct().collect())
        if not touched:
            current = self.read()
            return current if current is not None else batch.where(F.lit(False))
        manifest = self._manifest(before=sequence)
        previous_paths = [manifest[p] for p in touched if p in manifest]
        previous = self.spark.read.parquet(*previous_paths) if previous_paths else None
        rows = build(previous, tagged)
        if SEQUENCE not in rows.columns:
            rows = rows.withColumn(SEQUENCE, F.lit(sequence).cast("long"))
        if self.columns is not None:
            rows = rows.select(*self.columns, SEQUENCE)
        folder = f"{self.root}/versions/{_attempt_name(sequence)}"
        rows.withColumn(_PART, self._part()).write.partitionBy(_PART).mode("errorifexists").parquet(folder)
        commits = [(sequence, p, f"{folder}/{_PART}={p}") for p in touched]
        self.spark.createDataFrame(commits, "sequence long, part long, path string").coalesce(1).write.mode(
            "append"
        ).json(self.commit_log)
        return self.read()

    def merge(self, batch: DataFrame, sequence: int | None = None) -> DataFrame | None:
        """Combine the touched partitions' previous rows with ``batch`` and commit them as ``sequence``."""
        if sequence is None:
            sequence = self.next_sequence()

        def build(previous: DataFrame | None, rows: DataFrame) -> DataFrame:
            return self.combine(rows if previous is None else previous.unionByName(rows))

        return self.merge_with(batch, sequence, build)


class AppendLog:
    """Rows appended per sequence number; a retried sequence replaces its earlier attempt.

    Used for side outputs of streaming jobs (quarantined rows, matched pairs,
    raw arrivals) where every row must appear exactly once per sequence. All
    attempts live under one folder as partitions ``_attempt=<sequence>-<id>``;
    the commit log names the attempt that counts for each sequence, and reads
    select those attempts with a partition filter. With a ``partition``
    expression the rows are further split into ``_part`` folders, and
    ``read(..., parts=...)`` reads only the named ones.
    """

    def __init__(self, spark: SparkSession, root: str, partition: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition = partition

    @property
    def data(self) -> str:
        return f"{self.root}/parts"

    def append(self, rows: DataFrame, sequence: int) -> None:
        """Record ``rows`` as the content of ``sequence``; an empty batch is recorded without data.

        The rows are evaluated once: whether there were any is seen from the files written.
        """
        attempt = _attempt_name(sequence)
        folder = f"{self.data}/{_ATTEMPT}={attempt}"
        part = (self.partition if self.partition is not None else F.lit(0)).cast("long")
        rows.withColumn(_PART, part).write.partitionBy(_PART).mode("errorifexists").parquet(folder)
        # a partitioned write of no rows leaves no files
        if not self.spark.read.schema(rows.schema).parquet(folder).inputFiles():
            attempt = ""
        self.spark.createDataFrame([(sequence, attempt)], "sequence long, path string").coalesce(
            1
        ).write.mode("append").json(f"{self.root}/_commits")

    def attempts(self, up_to: int | None = None, since: int | None = None) -> list[str]:
        """The attempt that counts for each sequence from ``since`` up to ``up_to``, skipping empty ones."""
        rows = _read_commit_log(self.spark, f"{self.root}/_commits")
        latest: dict[int, str] = {}
        for r in sorted(rows, key=lambda r: (r.sequence, r.path)):
            if (up_to is None or r.sequence <= up_to) and (since is None or r.sequence >= since):
                latest[r.sequence] = r.path
        return [latest[s] for s in sorted(latest) if latest[s]]

    def last_sequence(self) -> int | None:
        """The highest sequence committed so far, None before the first."""
        rows = _read_commit_log(self.spark, f"{self.root}/_commits")
        return max((r.sequence for r in rows), default=None)

    def read(
        self, schema, up_to: int | None = None, parts: list[int] | None = None, since: int | None = None
    ) -> DataFrame:
        """Rows appended from sequence ``since`` up to ``up_to``; only partitions ``parts`` when given."""
        empty = self.spark.createDataFrame([], schema)
        attempts = self.attempts(up_to, since)
        if not attempts:
            return empty
        df = self.spark.read.parquet(self.data).where(F.col(_ATTEMPT).isin(attempts))
        if parts is not None:
            df = df.where(F.col(_PART).isin(parts))
        return df.select(*empty.columns)


def _attempt_name(sequence: int) -> str:
    """Folder name of one attempt at a sequence; names sort by sequence, then by time of the attempt."""
    return f"{sequence:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _read_commit_log(spark: SparkSession, path: str, schema: str = "sequence long, path string") -> list:
    """Rows of a commit log; empty when nothing has been committed yet.

    A commit log holds one tiny row per committed version, so collecting it to
    the driver is bounded by the number of commits, not by the data.
    """
    try:
        return spark.read.schema(schema).json(path).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise


def recreate_table(spark: SparkSession, name: str, columns_ddl: str, location: str) -> None:
    """Drop ``name`` if it exists and create it empty, typed, at a fresh ``location``.

    The table is external (it has a LOCATION), so dropping an earlier version
    removes only the catalog entry, never files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION '{location}'")


def insert_select(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column position, converting to the table's column types."""
    target = df.sparkSession.table(table).schema
    if len(target) != len(df.columns):
        raise ValueError(f"{table} has {len(target)} columns, the rows have {len(df.columns)}")
    converted = df.select(
        *[F.col(c).cast(field.dataType).alias(field.name) for c, field in zip(df.columns, target)]
    )
    converted.write.insertInto(table)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view named ``name``, replacing an older one; views hold no order."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_sql_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Publish ``select_sql`` as a view in the catalog, replacing an older one of that name.

    The view is stored as SQL text, so each read re-resolves its input tables and
    reflects files added to them since it was created. Other sessions can read it, later
    ones too if the catalog is a metastore that lasts.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return spark.table(name)


def _publications(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{(root or scratch_root(spark) + '/tidewater/published').rstrip('/')}/{name}"


def publish_rows(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Publish the rows of ``df`` under ``name`` for other and later sessions, replacing those published before.

    The rows are written to a new folder below ``root``; then a view in the catalog is
    pointed at it in one step. Readers see all old rows or all new ones, and rows
    published before stay on disk for queries that still read them.
    """
    spark, home = df.sparkSession, _publications(df.sparkSession, name, root)
    sequence = time.time_ns()
    folder = f"{home}/rows/{_attempt_name(sequence)}"
    df.write.mode("errorifexists").parquet(folder)
    spark.createDataFrame([(sequence, folder)], "sequence long, path string").coalesce(1).write.mode("append").json(f"{home}/_commits")
    return _show_published(spark, name, folder)


def published_rows(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Rows last published under ``name``; makes the name known again where the catalog ended with its session."""
    commits = _read_commit_log(spark, f"{_publications(spark, name, root)}/_commits")
    if not commits:
        raise LookupError(f"nothing is published as {name}")
    return _show_published(spark, name, max(commits).path)


def _show_published(spark: SparkSession, name: str, folder: str) -> DataFrame:
    return publish_sql_view(spark, name, f"SELECT * FROM parquet.`{folder}`")
