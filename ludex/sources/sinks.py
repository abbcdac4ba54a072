"""Table sinks that never leave a half-written table behind.

A table is written to a staging folder next to its final place and moved
there only after Spark's job commit succeeded, so readers see either the
whole table or nothing.  A rerun after a stop finds the published table and
skips it, and a staging folder left by a stopped run is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_published(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` atomically and return the written table.

    If ``path`` is already a published table it is kept as is (a resumed run
    does not write it twice).
    """
    spark = df.sparkSession
    if not is_published(spark, path):
        staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        fs, src = _fs_path(spark, staging)
        _, dst = _fs_path(spark, path)
        parent = dst.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not publish {staging} as {path}")
    return spark.read.parquet(path)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file (used to flag a finished multi-table batch)."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def swap_pointer(spark: SparkSession, pointers_dir: str, name: str, target: str) -> None:
    """Make ``target`` current by adding a pointer file named ``name``.

    The pointer is written under a temporary name and renamed into place, so
    it appears whole; the current target is the one named by the pointer
    with the greatest name (see ``current_pointer``).  Old pointers are left
    as a history.
    """
    path = f"{pointers_dir.rstrip('/')}/{name}"
    staging = f"{pointers_dir.rstrip('/')}/_{name}.tmp"
    write_marker(spark, staging, target)
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, path)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not add pointer {path}")


def current_pointer(spark: SparkSession, pointers_dir: str) -> str | None:
    """The target named by the latest pointer in ``pointers_dir``."""
    fs, hpath = _fs_path(spark, pointers_dir)
    if not fs.exists(hpath):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                   if s.isFile() and not s.getPath().getName().startswith("_"))
    if not names:
        return None
    return read_marker(spark, f"{pointers_dir.rstrip('/')}/{names[-1]}")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to SQL in this session under ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
