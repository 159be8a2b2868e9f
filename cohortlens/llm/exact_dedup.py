"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import column, lower_ascii, other_columns, stored


class DigestIndex:
    """Digests of all texts kept so far, as a Parquet table bucketed and sorted by digest.

    The files stay at ``path``; opening the same path again, in this or another
    session, continues the index. Each digest has one row: the id of the
    document that holds the text. ``buckets`` must stay the same for a path.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        """Add digests that the index does not hold yet."""
        (fresh.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Every row of a delivery with the document that stands for its text.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. A text that the index holds keeps its stored document. Of the equal
    texts of this delivery, the one with the largest id stays, and its digest is
    appended to the index. A null id is smaller than any other. Returns the
    columns of ``docs`` without the text, and keep_id, group_size (rows of this
    delivery with the text), kept, text_sha256; input columns with these names
    are replaced. Rows repeated with the kept id are all marked kept. An empty
    delivery returns no rows and leaves the index as it is.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    others = other_columns(docs, [text_col, *added])
    text = lower_ascii(F.coalesce(column(text_col), F.lit("")))
    rows = stored(docs.select(F.struct(*map(column, others)).alias("row"), column(id_col).alias("id"),
                              F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "digests")
    groups = stored(rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")),
                    "text-groups")
    fresh = groups.join(index.rows().hint("merge"), "digest", "left_anti")
    index.append(fresh)
    decided = stored(groups.drop("keep_id").join(index.rows().hint("merge"), "digest"), "text-decisions")
    return (rows.join(decided, "digest")
            .select("row.*", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
