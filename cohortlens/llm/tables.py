"""Reading, storing and annotating document tables."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import session

#: Bytes of one Arrow batch sent to a Python worker, so that long texts stay in bounded memory.
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for jobs over long texts: UTC dates and batches bounded in bytes."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Later reads start from the files, whichever executors are lost, and the
    planner knows the table's size.
    """
    path = session.new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def other_columns(df: DataFrame, replaced: list[str]) -> list[str]:
    """The columns of ``df`` whose names, in any case, are not in ``replaced``."""
    lower = {c.lower() for c in replaced}
    return [c for c in df.columns if c.lower() not in lower]


def column(name: str):
    """The column called exactly ``name``, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def annotate(df: DataFrame, text_col: str, fields: str,
             batches: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]) -> DataFrame:
    """``df`` with result columns computed in Python from the whole text of each row.

    Only the text, as UTF-8 bytes, goes to the Python workers. A column of
    ``df`` that has the name of a result column is replaced by it.
    """
    added = T.StructType.fromDDL(fields).fieldNames()
    result = free_name(df, "result")
    run = F.arrow_udf(batches, fields)
    kept = other_columns(df, added)
    return (df.select(*map(column, kept), run(column(text_col).cast("binary")).alias(result))
            .select(*map(column, kept), *(F.col(f"{result}.{c}").alias(c) for c in added)))


def lower_ascii(text):
    """``text`` with A-Z in lower case and every other character unchanged."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, lower))


def block_row(block: int, value: np.ndarray) -> pa.RecordBatch:
    """One row (block int, data binary) with the array's bytes, compressed: filters are mostly zeros."""
    return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                       "data": pa.array([zlib.compress(value.tobytes(), 1)], pa.binary())})


def block_value(data: bytes, dtype: type = np.uint8) -> np.ndarray:
    """The array of a row made by ``block_row``."""
    return np.frombuffer(zlib.decompress(data), dtype)


def merged_blocks(df: DataFrame, merge: Callable[[np.ndarray, np.ndarray], np.ndarray], name: str,
                  dtype: type = np.uint8) -> DataFrame:
    """One row for each block number of ``df``, whose rows are made by ``block_row``.

    ``merge`` takes the value so far and the next. Rows of a block stream through
    its task one at a time, so a task holds the value of one block and never all
    the rows of a block.
    """
    def fold(batches):
        current, value = None, None
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = block_value(data.as_py(), dtype)
                if block == current:
                    value = merge(value, new)
                else:
                    if value is not None:
                        yield block_row(current, value)
                    current, value = block, new
        if value is not None:
            yield block_row(current, value)

    def blocks(frame):
        return frame.repartition("block").sortWithinPartitions("block").mapInArrow(fold, "block int, data binary")

    # Two levels: each block is first merged in up to 32 parts, so that many
    # contributing partitions do not meet in one task.
    part = df.select("block", "data", F.pmod(F.xxhash64("data"), F.lit(32)).cast("int").alias("part"))
    first = (part.select((F.col("block") * 32 + F.col("part")).alias("block"), "data"))
    halfway = blocks(first).select(F.floor(F.col("block") / 32).cast("int").alias("block"), "data")
    return stored(blocks(halfway), name)
