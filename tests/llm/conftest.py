"""Small made-up documents, odd ones included, for the tests of this folder."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("n_chars", T.LongType())])
#: Column names that the operators use for their results or inside.
CLASHES = ["row", "id", "kept", "shard", "size", "start", "fingerprint", "result", "n_lines", "items", "a.b", "row_no"]


@pytest.fixture
def documents(spark):
    """Rows of the documents table from (doc_id, text) or (doc_id, text, source)."""
    def make(*rows, clashes: bool = False):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        df = spark.createDataFrame(full, SCHEMA)
        if clashes:
            from pyspark.sql import functions as F
            df = df.select("*", *(F.lit(i).alias(c) for i, c in enumerate(CLASHES)))
        return df
    return make


#: Texts that are odd in one way each: null, empty, blank, long, repeated, beyond ASCII. Made up.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "word " * 30_000), (5, "ÀÉ Straße 日本語 İx"), (6, "same text here"),
       (7, "same text here"), (7, "same text here"), (None, "no id at all"), (8, "SAME text HERE"), (9, None, None)]
