"""The pipeline's stages one after the other on a few made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline
from cohortlens.llm import tables

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_columns_and_drop_copies(spark):
    docs = tables.read(spark, FOLDER, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = tables.stored(stage(spark, docs, FOLDER), "stage")
        assert docs.dtypes == columns, name
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(left) == len(set(left)) and 0.5 * len(ids) < len(left) <= len(ids) and set(left) <= ids
        ids = set(left)
    pieces = corpus_pipeline.packed(spark, docs, FOLDER)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids
