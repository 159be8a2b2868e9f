"""Table writes.

Partitioned tables are range-partitioned on (partition columns, cluster
columns) before the write: each task then holds a contiguous slice of dates,
writes few files, and no single date has to fit in one task, which a plain
``repartition(date)`` would require. A hash of the row comes last in the range
keys, so that rows with equal keys can also be dealt to several tasks. Rows are sorted within each file on the
clustering columns so Parquet row-group statistics can skip data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlens import session


@dataclass(frozen=True)
class Derived:
    """Columns that follow from the others of their row, and so are found after the shuffle of a write."""

    columns: list[str]
    add: Callable[[DataFrame], DataFrame]


def _layout(df: DataFrame, partition_by: list[str], sort_by: list[str], derived: Derived | None = None) -> DataFrame:
    keys = [*partition_by, *sort_by]
    if not keys:
        return df
    sent = df.drop(*(c for c in derived.columns if c not in keys)) if derived else df
    dealt = sent.repartitionByRange(*keys, F.xxhash64(*sent.columns)).sortWithinPartitions(*keys)
    return derived.add(dealt).select(*df.columns) if derived else dealt


@dataclass(frozen=True)
class Measures:
    """Aggregates over the rows of a table, taken while it is written."""

    columns: list[Column]
    taken: Observation = field(default_factory=Observation)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, measures: Measures | None = None,
                derived: Derived | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    partition_by = partition_by or []
    rows = _layout(df, partition_by, sort_by or [], derived)
    if measures:  # after the layout, whose sampling would count rows twice
        rows = rows.observe(measures.taken, *measures.columns)
    writer = rows.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: The two folders that the versions of a stored table take turns in.
COPIES = ("copy-1", "copy-2")


def _committed_at(spark: SparkSession, folder: str) -> int:
    """When Spark committed the write of a folder, in milliseconds; -1 if it has not."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    files = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(marker).getModificationTime() if files.exists(marker) else -1


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has committed a write to the folder."""
    return _committed_at(spark, folder) >= 0


def current_copy(spark: SparkSession, table: str) -> str | None:
    """The folder with the latest complete version of a stored table, or None."""
    written = [(at, folder) for folder in (f"{table}/{c}" for c in COPIES)
               if (at := _committed_at(spark, folder)) >= 0]
    return max(written)[1] if written else None


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None, measures: Measures | None = None,
                  derived: Derived | None = None) -> str:
    """Replace the stored table at the lasting location ``table`` and return the new copy's folder.

    The rows go to the folder that is not in use and count from the moment that
    Spark commits them: a stop before leaves the old version in force. ``df`` may
    read the table itself, and readers of the old version can finish, until the
    replacement after this one.
    """
    current = current_copy(df.sparkSession, table)
    folder = next(f for f in (f"{table}/{c}" for c in COPIES) if f != current)
    write_table(df, folder, partition_by, sort_by, measures, derived)
    return folder


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         sort_by: list[str] | None = None, derived: Derived | None = None) -> None:
    """Replace only the partitions present in ``df``; all others stay as they are."""
    (_layout(df, partition_by, sort_by or [], derived).write.mode("overwrite").option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` from files of this run, for plans that read it several times.

    Unlike a checkpoint, the files are compressed and give only the columns that a plan reads.
    """
    path = session.new_output_dir(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path, like=df)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table back, with the column order of ``like`` if given."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
