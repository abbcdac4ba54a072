"""Running a stream to the end of its input with exactly-once batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ludex.sources.sinks import is_published, publish
from ludex.sources.store import RAW_SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one store table with its fixed schema.

    ``path`` may be a folder of Parquet files or a single Parquet file; a
    file source watches folders, so a single file is read as its folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop.

    Progress lives in ``checkpoint``; started again, the query resumes after
    the last committed batch and replays an unfinished one with the same id.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The published batch folder with the highest id under ``root`` (below
    ``before`` when given)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)
                   if s.isDirectory() and s.getPath().getName().startswith("batch="))
    if before is not None:
        names = [n for n in names if int(n.split("=", 1)[1]) < before]
    for name in reversed(names):
        full = f"{root.rstrip('/')}/{name}"
        if is_published(spark, full):
            return full
    return None


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All published batch folders under ``root`` as one table."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    dirs = [f"{root.rstrip('/')}/{s.getPath().getName()}" for s in fs.listStatus(path)
            if s.isDirectory() and s.getPath().getName().startswith("batch=")]
    dirs = [d for d in dirs if is_published(spark, d)]
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


def latest_values(deltas: DataFrame, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """The newest row per key from update-mode batch outputs.

    In update mode each batch writes only the keys it changed, with their
    full current values, so the current table is the row of each key from
    its latest batch.
    """
    from pyspark.sql import functions as F

    from ludex.operators.topk import first_per_group
    return first_per_group(deltas, keys, [F.col(batch_col).desc()]).drop(batch_col)


def _batch_ids(spark: SparkSession, root: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and \
                is_published(spark, f"{root.rstrip('/')}/{name}"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def published_batches(spark: SparkSession, root: str) -> list[int]:
    """The ids of the completely written batches under ``root``, ascending."""
    return _batch_ids(spark, root, "batch=")


def snapshot_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/snapshot={batch_id:012d}"


def current_changes(spark: SparkSession, root: str, keys: list[str], schema,
                    before: int | None = None) -> DataFrame:
    """The current table of an update-mode output: the latest snapshot plus the
    batches written after it, newest row per key.  With ``before``, the table as
    it was before that batch."""
    snapshots, batches = ([b for b in _batch_ids(spark, root, kind) if before is None or b < before]
                          for kind in ("snapshot=", "batch="))
    since = snapshots[-1] if snapshots else -1
    later = [b for b in batches if b > since]
    parts = [batch_dir(root, b) for b in later]
    if snapshots:
        parts.insert(0, snapshot_dir(root, since))
    if not parts:
        return spark.createDataFrame([], schema).drop("batch_id")
    return latest_values(spark.read.schema(schema).parquet(*parts), keys)


def compact_changes(spark: SparkSession, root: str, keys: list[str], schema,
                    min_batches: int = 20) -> None:
    """Fold the batches written since the last snapshot into a new snapshot once
    there are at least ``min_batches`` of them, so reads stay bounded.

    Old folders are left in place; readers skip everything older than the
    newest snapshot.
    """
    from pyspark.sql import functions as F

    snapshots = _batch_ids(spark, root, "snapshot=")
    since = snapshots[-1] if snapshots else -1
    later = [b for b in _batch_ids(spark, root, "batch=") if b > since]
    if len(later) < min_batches:
        return
    current = current_changes(spark, root, keys, schema)
    publish(current.withColumn("batch_id", F.lit(later[-1]).cast("long")),
            snapshot_dir(root, later[-1]))
