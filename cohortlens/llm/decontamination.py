"""Finding benchmark text inside documents by winnowed fingerprints."""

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

#: log2 of the bits of the filter that spares most fingerprints the join: 2 MB.
FILTER_BITS = 24

#: Digits, letters and all characters beyond ASCII stay, A-Z in lower case; the rest separates words.
_WORD_BYTES = bytes(c if 0x30 <= c <= 0x39 or c >= 0x80 else ord(chr(c).lower()) if chr(c).isalpha() else 0x20
                    for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def winnow(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and values of the fingerprints of hashed words, and the words k in each.

    Of every ``span`` words, the k-gram with the smallest hash is kept, the last
    of equal ones. Two texts that share ``span`` words thus share a fingerprint
    inside them.
    """
    k = (span + 1) // 2
    if len(words) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), k
    grams = np.full(len(words) - k + 1, span, np.uint64)
    for i in range(k):
        grams = (grams ^ words[i:len(words) - k + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    window = span - k + 1
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    kept = np.unique(np.arange(len(views)) + window - 1 - views.argmin(1))
    return kept, grams[kept], k


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _digest(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()[:16]


def _benchmark_spans(benchmark: DataFrame, span: int, id_col: str, text_col: str) -> DataFrame:
    """(item_id, size, prints, windows) for each item with words; size is the span or all words of a shorter item."""
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in batch.to_pylist():
                words = words_of(text)
                size = min(span, len(words))
                prints = winnow(_hashed(words), size)[1] if words else np.zeros(0, np.uint64)
                windows = {_digest(words[i:i + size]) for i in range(len(words) - size + 1)} if words else ()
                rows.append((size, prints.view(np.int64).tolist(), list(windows)))
            yield pa.array(rows, pa.struct([("size", pa.int32()), ("prints", pa.list_(pa.int64())),
                                            ("windows", pa.list_(pa.binary()))]))

    run = F.arrow_udf(spans, "size int, prints array<bigint>, windows array<binary>")
    return stored(benchmark.select(column(id_col).cast("string").alias("item_id"),
                                   run(column(text_col).cast("binary")).alias("s"))
                  .select("item_id", "s.*").where("size > 0"), "benchmark-spans")


def _print_filter(prints: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size that holds every fingerprint of the benchmark."""
    def fill(batches):
        bitmap = bloom.empty(FILTER_BITS)
        for batch in batches:
            bloom.add(bitmap, bloom.places(batch.column(0).to_numpy().view(np.uint64), bitmap))
        yield block_row(0, bitmap)

    merged = merged_blocks(prints.mapInArrow(fill, "block int, data binary"), np.bitwise_or,
                           "fingerprint-filter").first()
    return block_value(merged.data) if merged else bloom.empty(FILTER_BITS)


def _matches(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """(row_no, start, size, items) for every window of a benchmark item that stands in a row.

    ``rows`` has row_no and hits, the fingerprints with the windows around them.
    """
    prints = stored(spans.select(F.explode("prints").alias("print")).distinct(), "benchmark-fingerprints")
    windows = stored(spans.select("item_id", F.explode("windows").alias("digest"))
                     .groupBy("digest").agg(F.collect_set("item_id").alias("items")), "benchmark-windows")
    hits = rows.select("row_no", F.explode("hits").alias("h")).select("row_no", "h.*").join(prints, "print", "left_semi")
    around = hits.select("row_no", F.explode("windows").alias("w")).select("row_no", "w.*").distinct()
    return stored(around.join(windows, "digest").select("row_no", "start", "size", "items"), "benchmark-matches")


def _with_hits(docs: DataFrame, spans: DataFrame, text_col: str, kept: list[str]) -> DataFrame:
    """(row, row_no, n_words, hits) with the fingerprints of each text that the benchmark may share."""
    sizes = sorted(r[0] for r in spans.select("size").distinct().collect())  # at most one for each span length
    shared = docs.sparkSession.sparkContext.broadcast(_print_filter(spans.select(F.explode("prints"))))

    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in batch.to_pylist():
                words, hits = words_of(text), []
                hashed = _hashed(words)
                for size in sizes:
                    at, prints, k = winnow(hashed, size)
                    found = bloom.holds(shared.value, bloom.places(prints, shared.value))
                    for i, value in zip(at[found].tolist(), prints[found].view(np.int64).tolist()):
                        starts = range(max(0, i + k - size), min(i, len(words) - size) + 1)
                        hits.append((value, [(s, size, _digest(words[s:s + size])) for s in starts]))
                rows.append((len(words), hits))
            window = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("digest", pa.binary())])
            hit = pa.struct([("print", pa.int64()), ("windows", pa.list_(window))])
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(hit))]))

    run = F.arrow_udf(search, "n_words bigint, hits array<struct<print:bigint,"
                              "windows:array<struct<start:int,size:int,digest:binary>>>>")
    return stored(docs.select(F.struct(*map(column, kept)).alias("row"),
                              F.monotonically_increasing_id().alias("row_no"),
                              run(column(text_col).cast("binary")).alias("s"))
                  .select("row", "row_no", "s.*"), "fingerprint-hits")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, span: int, text_col: str = "text",
                        item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every row with the benchmark text that it repeats.

    A window is ``span`` consecutive words of an item, or all words of a shorter
    item. Every occurrence of a window in a document is found: its fingerprint is
    shared, and the hit is extended to the windows around it, which are compared
    whole. Returns the columns of ``docs`` without the text, and n_words, n_hit
    (words inside such occurrences), items (ids of the items, sorted as text)
    and contaminated; input columns with these names are replaced. Null and empty
    texts have no words; an item without an id contaminates but is not listed.
    Items that share an id count once. An empty benchmark hits nothing.
    """
    added = ["n_words", "n_hit", "items", "contaminated"]
    spans = _benchmark_spans(benchmark, span, item_id, item_text)
    rows = _with_hits(docs, spans, text_col, other_columns(docs, [text_col, *added]))
    matches = _matches(rows, spans)
    stretch = F.struct("start", (F.col("start") + F.col("size")).alias("stop"))
    covered = F.aggregate(
        F.array_sort(F.collect_set(stretch)), F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda done, s: F.struct((done.words + F.greatest(F.lit(0), s.stop - F.greatest(done.upto, s.start))).alias("words"),
                                 F.greatest(done.upto, s.stop).alias("upto")),
        lambda done: done.words.cast("long"))
    n_hit = matches.groupBy("row_no").agg(covered.alias("n_hit"))
    items = (matches.select("row_no", F.explode("items").alias("item")).distinct()
             .groupBy("row_no").agg(F.array_sort(F.collect_list("item")).alias("items")))
    found = stored(n_hit.join(items, "row_no", "left"), "contaminated-rows")
    return (rows.drop("hits").join(found, "row_no", "left")
            .select("row.*", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int, text_col: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows that repeat a window of a benchmark item."""
    spans = _benchmark_spans(benchmark, span, item_id, item_text)
    rows = _with_hits(docs, spans, text_col, docs.columns)
    found = stored(_matches(rows, spans).select("row_no").distinct(), "contaminated-rows")
    return rows.join(found, "row_no", "left_anti").select("row.*")
