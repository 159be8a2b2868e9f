"""Exact global ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.
``global_position`` range-partitions on the full ordering instead (a unique
tiebreaker column keeps a hot value from landing in one partition), numbers
rows inside each partition, and adds the row count of all earlier
partitions, taken from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import session


def global_position(df: DataFrame, order: list[Column], out: str = "_pos") -> DataFrame:
    """Add a 0-based position in the total order ``order`` (which must be unique).

    The dealt rows are checkpointed before they are counted and numbered:
    range bounds come from a sample, and dealing the rows again could place
    them in other partitions than those that were counted.
    """
    session.shared_root(df.sparkSession)
    parted = (df.repartitionByRange(*order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    local = parted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    # one row per partition: bounded by the partition count, safe to broadcast
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def ntile_of_position(pos: Column, n_rows: Column, tiles: int) -> Column:
    """0-based tile of a 0-based position when ``n_rows`` rows split into
    ``tiles`` groups whose sizes differ by at most one, earlier groups larger."""
    q = F.floor(n_rows / tiles)
    r = n_rows - q * tiles
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1))).otherwise(
        r + F.floor((pos - big) / F.greatest(q, F.lit(1)))).cast("long")


def top_k_with_ties(df: DataFrame, group: list[str], score: str, k: int,
                    buckets: int = 64, key: str = "user_id") -> DataFrame:
    """Rows whose rank (1 + rows of the group with a higher score) is <= k.

    Each group is first cut to its local top k (with ties) inside hash
    buckets of ``key``; a row in the global top k is in its bucket's top k,
    so the final ranking over the survivors is exact and never sees more
    than ``buckets`` x k-plus-ties rows per group.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    cands = (df.withColumn("_b", bucket)
             .withColumn("_lr", F.rank().over(Window.partitionBy(*group, "_b")
                                              .orderBy(F.col(score).desc())))
             .where(F.col("_lr") <= k).drop("_b", "_lr"))
    ranked = cands.withColumn(
        "rank", F.rank().over(Window.partitionBy(*group).orderBy(F.col(score).desc())))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("long"))
