"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_label(rows: DataFrame, label: str, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows of each label with ``weight``, the rows that each stands for.

    Rows are chosen where they lie, by a hash of ``key``, so the same rows are
    chosen every time. Rows without a label are left out. Labels are the classes
    of a classifier, so their counts are few and go through the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0).withColumn("weight", F.lit(1.0))
    weights = F.create_map(*(F.lit(x) for value, n in counts for x in (value, max(n / at_most, 1.0))))
    unit = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
    return rows.withColumn("weight", weights[F.col(label)]).where(unit * F.col("weight") < 1)
