"""Removing lines that repeat across documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import bloom
from cohortlens.llm.tables import block_row, block_value, column, merged_blocks, other_columns, stored

#: log2 of the bits of each Bloom filter: 16 MB, whatever the size of the input.
FILTER_BITS = 27
_BLOCK_BITS = 20
_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes | None) -> list[bytes]:
    """The key of each line: white space stripped at both ends, A-Z in lower case."""
    return [line.strip(_SPACE) for line in (text or b"").lower().split(b"\n")]


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _merge_seen(held: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Two filters, once-seen then twice-seen: what both have seen once has been seen twice."""
    (held_once, held_twice), (once, twice) = held.reshape(2, -1), new.reshape(2, -1)
    return np.concatenate([held_once | once, held_twice | twice | held_once & once])


def repeated_line_filter(docs: DataFrame, text_col: str = "text", bits: int = FILTER_BITS) -> np.ndarray:
    """Bloom filter of the line keys that may lie in two documents or more.

    Each partition fills a once-seen and a twice-seen filter; they are merged
    block by block. No repeated key is missing. The filter has a fixed size: with
    more distinct lines than it has room for, more single lines pass it and are
    weeded out by the exact count that follows.
    """
    block_bits = min(bits, _BLOCK_BITS)

    def seen(batches):
        once, twice = bloom.empty(bits), bloom.empty(bits)
        for batch in batches:
            documents = [set(line_keys(text.as_py())) - {b""} for text in batch.column(0)]
            hashes, times = np.unique(_hashes(key for keys in documents for key in keys), return_counts=True)
            places = bloom.places(hashes, once)
            bloom.add(twice, places[:, (times > 1) | bloom.holds(once, places)])
            bloom.add(once, places)
        size = 1 << (block_bits - 3)
        for block in range(1 << (bits - block_bits)):
            part = np.stack([once[block * size:(block + 1) * size], twice[block * size:(block + 1) * size]])
            if part.any():
                yield block_row(block, part)

    filters = docs.select(column(text_col).cast("binary")).mapInArrow(seen, "block int, data binary")
    merged = merged_blocks(filters, _merge_seen, "line-filters")
    twice = np.zeros((1 << (bits - block_bits), 1 << (block_bits - 3)), np.uint8)
    for row in merged.toLocalIterator():  # 2**bits bits in all
        twice[row.block] = block_value(row.data).reshape(2, -1)[1]
    return twice.reshape(-1)


def drop_repeated_lines(docs: DataFrame, min_docs: int, keep_first: bool = False, id_col: str = "doc_id",
                        text_col: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with every line removed whose key lies in at least ``min_docs`` documents.

    A document is a row; a key that repeats inside one document counts once.
    Empty keys are never removed. With ``keep_first``, the first line of a key in
    the document with the smallest id stays. Lines are split at the newline
    character and the rest joined by it again; a null text counts as one empty
    line and becomes the empty text. Returns the columns of ``docs`` with the new
    text, and n_lines (before removal) and n_dropped; input columns with these
    names are replaced.
    """
    suspects = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, text_col, bits))

    def suspected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """For each text, the digests of suspected keys and the lines where they stand."""
        for batch in batches:
            documents = []
            for text in batch.to_pylist():
                lines: dict[bytes, list[int]] = {}
                for i, key in enumerate(line_keys(text)):
                    if key:
                        lines.setdefault(key, []).append(i)
                documents.append(lines)
            hashes = _hashes(key for lines in documents for key in lines)
            hits = iter(bloom.holds(suspects.value, bloom.places(hashes, suspects.value)).tolist())
            rows = [[(hashlib.sha256(key).digest()[:16], where) for key, where in lines.items() if next(hits)]
                    for lines in documents]
            yield pa.array(rows, pa.list_(pa.struct([("digest", pa.binary()), ("lines", pa.list_(pa.int32()))])))

    find = F.arrow_udf(suspected, "array<struct<digest:binary,lines:array<int>>>")
    others = other_columns(docs, [text_col, "n_lines", "n_dropped"])
    rows = stored(docs.select(F.struct(*map(column, others)).alias("row"), column(text_col).alias("text"),
                              column(id_col).alias("id"), F.monotonically_increasing_id().alias("row_no"),
                              find(column(text_col).cast("binary")).alias("suspects")), "suspected-lines")
    places = rows.select("id", "row_no", F.explode("suspects").alias("s")).select("id", "row_no", "s.*")
    repeated = stored(places.groupBy("digest")
                      .agg(F.count("*").alias("docs"), F.min(F.struct("id", "row_no")).alias("first"))
                      .where(F.col("docs") >= min_docs).select("digest", F.col("first.row_no").alias("first_row")),
                      "repeated-lines")
    lines = F.col("lines")
    if keep_first:
        lines = F.when(F.col("row_no") == F.col("first_row"), F.slice("lines", 2, F.size("lines"))).otherwise(lines)
    drops = stored(places.join(repeated, "digest").groupBy("row_no")
                   .agg(F.flatten(F.collect_list(lines)).alias("drop")), "dropped-lines")

    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, dropped in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, drop in zip(texts.to_pylist(), dropped.to_pylist()):
                all_lines, gone = (text or "").split("\n"), set(drop or ())
                kept.append("\n".join(x for i, x in enumerate(all_lines) if i not in gone) if gone else text or "")
                n_lines.append(len(all_lines))
                n_dropped.append(len(gone))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
                                              pa.array(n_dropped, pa.int64())], names=["text", "n_lines", "n_dropped"])

    cut = F.arrow_udf(without, "text string, n_lines bigint, n_dropped bigint")
    done = rows.drop("suspects").join(drops.hint("merge"), "row_no", "left").select("row", cut("text", "drop").alias("cut"))
    columns = {c: F.col("row").getField(c) for c in others} | {text_col: F.col("cut.text")}
    order = [c for c in docs.columns if c in columns]
    return done.select(*(columns[c].alias(c) for c in order), "cut.n_lines", "cut.n_dropped")
