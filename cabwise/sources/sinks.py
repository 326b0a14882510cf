"""Table writers: plain overwrite sinks, versioned tables and partition merges.

All outputs go under a folder the caller names, or under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Writes are idempotent: re-running a
step after a stop produces the same table, so a lost executor or a restarted
job never loses or repeats rows.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Where it is unset, a local session gets a temporary folder; a cluster must name one."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
    if not d:
        cp = sc.getCheckpointDir()
        if cp:
            d = cp.rsplit("/", 1)[0]
    if not d and re.fullmatch(r"local(\[.*\])?", sc.master):  # driver and executors are one process
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        d = sc.getCheckpointDir().rsplit("/", 1)[0]
    if not d:
        raise ValueError("spark.checkpoint.dir is not set; outputs need a shared folder")
    return d


def output_dir(spark: SparkSession, tables_root: str, job: str) -> str:
    """Folder for the outputs of ``job`` run over the tables in ``tables_root``."""
    key = hashlib.sha1(os.path.abspath(tables_root).encode()).hexdigest()[:12]
    return f"{work_dir(spark).rstrip('/')}/cabwise/{key}/{job}"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage for good.

    A checkpoint hands on what Spark inferred about the columns.  In a loop that knowledge
    doubles with every round, until planning takes longer than the work.
    """
    path = f"{work_dir(df.sparkSession).rstrip('/')}/cabwise/rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder, or a file in it, that this module created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_table(df: DataFrame, path: str, formats=("parquet",), partition_by=None) -> None:
    """Overwrite ``path`` (one sub-folder per format when several are asked for)."""
    formats = tuple(formats)
    for fmt in formats:
        target = path if len(formats) == 1 else f"{path}/{fmt}"
        w = df.write.mode("overwrite")
        if partition_by:
            w = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
        if fmt == "csv":
            w.option("header", True).option("encoding", "UTF-8").csv(target)
        elif fmt == "json":
            w.json(target)
        else:
            w.parquet(target)


def write_json_row(df: DataFrame, path: str) -> None:
    """Write a small report as one JSON file (one partition)."""
    df.coalesce(1).write.mode("overwrite").json(path)


class VersionedTable:
    """A table stored as numbered versions ``v=000001``; a version counts once it
    carries Spark's ``_SUCCESS`` marker, so a write stopped half-way is ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> list[tuple[int, bool]]:
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                ok = fs.exists(st.getPath().suffix("/_SUCCESS"))
                out.append((int(name[2:]), bool(ok)))
        return sorted(out)

    def current_path(self) -> str | None:
        done = [v for v, ok in self._versions() if ok]
        return f"{self.path}/v={done[-1]:06d}" if done else None

    def read(self, schema=None) -> DataFrame | None:
        cur = self.current_path()
        if cur is None:
            return None
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(cur)

    def commit(self, df: DataFrame, partition_by=None) -> str:
        vs = self._versions()
        nxt = (vs[-1][0] + 1) if vs else 1
        target = f"{self.path}/v={nxt:06d}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
        return target


def within(rows: DataFrame, partition_col: str) -> Column:
    """Condition that ``partition_col`` has one of the values it has in ``rows``.

    The values are few (one for each touched partition) and enter the plan as literals,
    so a scan of the partitioned table lists and reads those partitions only."""
    values = [r[0] for r in rows.select(partition_col).distinct().collect()]
    known = F.col(partition_col).isin([v for v in values if v is not None])
    return known | F.col(partition_col).isNull() if None in values else known


def _overwrite_partitions(spark: SparkSession, staging: str, path: str, partition_col: str, schema: StructType) -> None:
    staged = spark.read.schema(schema).parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def _finish_stopped_merge(spark: SparkSession, path: str, partition_col: str, schema: StructType) -> None:
    """Apply merged rows that were staged in full but whose overwrite may not have ended.

    The staging folder of an earlier run stays; a marker file says that it is done with."""
    fs, folder = _fs(spark, f"{path}_staging")
    for found in fs.listStatus(folder) if fs.exists(folder) else []:
        staging, applied = found.getPath(), found.getPath().suffix("/_APPLIED")
        if fs.exists(staging.suffix("/_SUCCESS")) and not fs.exists(applied):
            _overwrite_partitions(spark, staging.toString(), path, partition_col, schema)
            fs.create(applied).close()


def merge_partitions(spark: SparkSession, batch: DataFrame, path: str, partition_col: str, resolve, schema: StructType) -> None:
    """Upsert ``batch`` into the table at ``path`` partitioned by ``partition_col``.

    Only partitions the batch touches are read and rewritten (dynamic partition
    overwrite); ``resolve`` turns the union of stored and new rows into one row
    per key.  The merged rows are staged first, so the overwrite never reads the
    files it replaces, and a merge that was stopped during the overwrite is
    finished by the next one.  Re-running the same batch gives the same table.
    One merge at a time may write to a table.
    """
    path = path.rstrip("/")
    _finish_stopped_merge(spark, path, partition_col, schema)
    merged = batch
    if path_exists(spark, path):
        merged = spark.read.schema(schema).parquet(path).where(within(batch, partition_col)).unionByName(batch)
    # REBALANCE by the partition column: one writer per partition value, with
    # AQE splitting an oversized value into several files of advisory size
    merged = resolve(merged).hint("rebalance", partition_col)
    staging = f"{path}_staging/{uuid.uuid4().hex}"
    merged.write.partitionBy(partition_col).parquet(staging)
    _overwrite_partitions(spark, staging, path, partition_col, schema)
    # without its marker first, so that a half-deleted folder never counts as complete
    _delete_own(spark, f"{staging}/_SUCCESS")
    _delete_own(spark, staging)
