"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import column, other_columns, stored


def running_totals(df: DataFrame, order: list[str], size: str, name: str) -> DataFrame:
    """``df`` with start (sum of ``size`` over all rows before) and position (rows before).

    Rows are dealt into ranges of ``order`` and stored with their range's number.
    Each range is summed on its own; the totals of the ranges before it, one row
    a range, are then added. Rows equal in ``order`` and all else may change places.
    """
    ranged = stored(df.withColumn("tie", F.monotonically_increasing_id())
                    .repartitionByRange(*order, "tie")
                    .withColumn("range_no", F.spark_partition_id()), name)
    ranges = ranged.groupBy("range_no").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("range_no", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range_no").orderBy(*order, "tie")
    return (ranged.withColumn("start", F.sum(size).over(inside) - F.col(size))
            .withColumn("position", F.row_number().over(inside).cast("long") - 1)
            .join(F.broadcast(offsets), "range_no")  # one row for each range partition
            .withColumn("start", F.col("start") + F.col("bytes_before"))
            .withColumn("position", F.col("position") + F.col("rows_before"))
            .drop("range_no", "tie", "bytes_before", "rows_before"))


def shard_by_bytes(docs: DataFrame, shards: int, order_by: str = "doc_id", text_col: str = "text",
                   overhead: int = 8) -> DataFrame:
    """Every row with its shard and its place there.

    Rows in the order of ``order_by`` (nulls first) are cut where the running
    sum of sizes passes equal targets; a row belongs to the shard that holds its
    middle byte, so a shard strays from its target by at most the largest row.
    A row's size is the UTF-8 length of its text, null counting as empty, plus
    ``overhead``. Returns the columns of ``docs`` without the text, and size,
    text_crc32, shard, slot (gapless from 0 in each shard); input columns with
    these names are replaced. An empty table gives no rows; with fewer rows
    than shards, some shards stay empty.
    """
    added = ["size", "text_crc32", "shard", "slot"]
    text = F.coalesce(column(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(F.struct(*map(column, other_columns(docs, [text_col, *added]))).alias("row"),
                              column(order_by).alias("key"),
                              (F.octet_length(text) + overhead).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32")), "row-sizes")
    placed = stored(running_totals(rows, ["key", "text_crc32"], "size", "row-ranges"), "row-places")
    total = placed.agg(F.max(F.col("start") + F.col("size"))).first()[0] or 1
    # Compared in halves of a byte, so that the middle of a row is a whole number.
    middle = (2 * F.col("start") + F.col("size")).cast("decimal(38,0)")
    cut = placed.withColumn("shard", F.floor(middle * shards / (2 * total)).cast("int"))
    first = cut.groupBy("shard").agg(F.min("position").alias("first"))
    return (cut.join(F.broadcast(first), "shard")  # one row for each shard
            .select("row.*", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")))
