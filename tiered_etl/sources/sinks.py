"""Sinks for the stored layers: one folder per batch, replaced as a whole on rerun.

Layout: `<layer root>/batch=YYYY-MM-DD/<partition dirs>/part-*.parquet`.

`replace_batches` writes all batches of a run in one Spark job with dynamic
partition overwrite, so other batches are never touched.  Dynamic overwrite
replaces leaf partitions only, so a batch that is stored already is first
replaced by an empty output: no stale route dates or vendors survive a rerun.
A single batch is written over its folder at once.
A run stopped in between leaves the batch empty until it is run again.

Before writing, Spark rebalances the rows by output folder: it joins small
folders into one task and splits a large one by its size, whatever its rows
hold.  Row counts are those of the stored files.

A folder name can't tell empty text from a missing value, so text columns that
name folders are stored in the files as well and restored from there.

Layers are read back with a declared schema, so partition values keep their
declared types ('0042' stays text) and are never inferred.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

BATCH_DIR = "batch"
# Batch folders cleared or filled at the same time.
DEFAULT_PARALLELISM = 8


def batch_path(root: str, batch: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{BATCH_DIR}={batch}"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the cluster's file system (not the Spark driver's local disk)."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a path."""
    hadoop_path, fs = _file_system(spark, path)
    return int(fs.getContentSummary(hadoop_path).getLength())


def stored_batches(spark: SparkSession, root: str) -> list[dt.date]:
    """Batches with a folder under `root`, ascending (a listing of the layer's top folder)."""
    hadoop_path, fs = _file_system(spark, root)
    if not fs.exists(hadoop_path):
        return []
    prefix = f"{BATCH_DIR}="
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
    return sorted(dt.date.fromisoformat(n[len(prefix):]) for n in names if n.startswith(prefix))


def for_each_batch(batches: Iterable, work: Callable, parallelism: int = DEFAULT_PARALLELISM) -> dict:
    """Run `work(batch)` for every batch, `parallelism` at a time; results keyed by batch."""
    batches = list(batches)
    if not batches:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(batches)))) as pool:
        return dict(zip(batches, pool.map(work, batches)))


def _empty_write(spark: SparkSession, schema: StructType, root: str, batch, partition_by: Sequence[str],
                 fmt: str) -> None:
    """Replace one batch folder by an empty output of `schema` (Spark's static overwrite)."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(batch_path(root, batch))


def replace_batches(spark: SparkSession, df: DataFrame, root: str, batches: Sequence, batch_column: str,
                    partition_by: Sequence[str] = (), fmt: str = "parquet",
                    parallelism: int = DEFAULT_PARALLELISM, whole_batch: bool = True) -> dict:
    """Replace the folders of `batches` under `root` with the rows of `df`, in one write job.

    `df` holds `batch_column` (stored as the batch folder) and the data columns;
    rows of other batches are left out.  With `whole_batch` false, only the leaf
    partitions present in the new rows are replaced and stored leaves the rows
    no longer produce are kept (plain dynamic partition overwrite).  Returns the
    rows stored per batch.
    """
    batches = list(batches)
    data = df.withColumnRenamed(batch_column, BATCH_DIR) if batch_column != BATCH_DIR else df
    data = data.filter(F.col(BATCH_DIR).isin(batches))
    data_schema = StructType([f for f in data.schema.fields if f.name != BATCH_DIR])
    layout = [BATCH_DIR, *partition_by]
    kept = data.withColumns({stored_text(c): F.col(c) for c in text_folders(data_schema, partition_by)})
    kept_schema = StructType([f for f in kept.schema.fields if f.name != BATCH_DIR])
    if whole_batch and len(batches) == 1:
        writer = kept.drop(BATCH_DIR).hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*partition_by) if partition_by else writer).format(fmt).save(batch_path(root, batches[0]))
        return {batches[0]: read_layer(spark, root, data_schema, partition_by, batches, fmt).count()}
    if whole_batch:
        stored = [b for b in batches if path_exists(spark, batch_path(root, b))]
        for_each_batch(stored, lambda b: _empty_write(spark, kept_schema, root, b, partition_by, fmt), parallelism)
    (kept.hint("rebalance", *layout).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*layout).format(fmt).save(root))
    missing = [b for b in batches if not path_exists(spark, batch_path(root, b))]
    for_each_batch(missing, lambda b: _empty_write(spark, kept_schema, root, b, partition_by, fmt), parallelism)
    if not batches:
        return {}
    written = read_layer(spark, root, data_schema, partition_by, batches, fmt)
    counts = {r[0]: r[1] for r in written.groupBy(BATCH_DIR).count().collect()}
    return {b: counts.get(b, 0) for b in batches}


def text_folders(schema: StructType, partition_by: Sequence[str]) -> list[str]:
    """Folder columns that hold text."""
    return [c for c in partition_by if isinstance(schema[c].dataType, StringType)]


def stored_text(column: str) -> str:
    """Name under which a folder column's text is stored in the files."""
    return f"{column}_text"


def layer_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """Schema for reading a layer: data columns, the partition columns, then `batch`."""
    by_name = {f.name: f for f in schema.fields}
    data = [f for f in schema.fields if f.name not in partition_by]
    data += [StructField(stored_text(c), StringType(), True) for c in text_folders(schema, partition_by)]
    parts = [by_name[c] for c in partition_by]
    return StructType(data + parts + [StructField(BATCH_DIR, DateType(), True)])


def read_layer(spark: SparkSession, root: str, schema: StructType, partition_by: Sequence[str] = (),
               batch: dt.date | str | Sequence | None = None, fmt: str = "parquet") -> DataFrame:
    """Stored rows of one batch, a list of batches or all, with declared types; a missing batch is an error.

    Only the folders of the batches asked for are listed, however many are stored.
    """
    if batch is None:
        path = root
    else:
        path = [batch_path(root, b) for b in ([batch] if isinstance(batch, (dt.date, str)) else batch)]
    reader = spark.read.schema(layer_schema(schema, partition_by)).option("basePath", root.rstrip("/"))
    rows = reader.format(fmt).load(path)
    texts = text_folders(schema, partition_by)
    return rows.withColumns({c: F.col(stored_text(c)) for c in texts}).drop(*map(stored_text, texts))
