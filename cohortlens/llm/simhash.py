"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.tables import annotate, column, other_columns, stored

#: Members of a bucket up to which they are compared with each other.
PAIRED_BUCKET = 512
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the shingles of ``words`` words: a bit is 1 if set in over half their hashes."""
    tokens = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not tokens:
        return 0
    joined, n = b" ".join(tokens), max(1, len(tokens) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts, stops = np.concatenate(([0], ends[:-1]))[:n].tolist(), (ends[-n:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[i:i + _HASHES_AT_ONCE], stops[i:i + _HASHES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int, text_col: str = "text") -> DataFrame:
    """``docs`` with simhash, a long whose 64 bits are the fingerprint; null text counts as empty."""
    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            prints = np.array([fingerprint(t or b"", words) for t in batch.to_pylist()], np.uint64)
            yield pa.StructArray.from_arrays([pa.array(prints.view(np.int64))], names=["simhash"])
    return annotate(docs, text_col, "simhash bigint", batches)


def _variants(simhash: Column, segments: int) -> Column:
    """Each segment with each of its bits wiped out in turn: (segment and bit, remaining bits)."""
    width = 64 // segments
    keys = []
    for segment in range(segments):
        mask = ((1 << width) - 1) << (segment * width)
        for bit in range(segment * width, (segment + 1) * width):
            wiped = int(np.uint64(mask & ~(1 << bit)).view(np.int64))
            keys.append(F.struct(F.lit(bit).alias("bit"), simhash.bitwiseAND(F.lit(wiped)).alias("rest")))
    return F.array(*keys)


def _linked(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Members that others of the same bucket lead to over close pairs, and the first member of each such group."""
    close = np.bitwise_count(members[:, None] ^ members[None, :]) <= distance
    first = np.arange(len(members))
    while True:
        nearest = np.where(close, first[None, :], len(members)).min(1)
        if (nearest == first).all():
            others = first != np.arange(len(members))
            return members[others], members[first[others]]
        first = nearest


def _bucket_links(buckets: DataFrame, distance: int) -> DataFrame:
    """(u, v) links that connect what is close within each bucket; ``all`` holds a bucket's fingerprints."""
    def links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for members in batch:
                u, v = _linked(np.sort(members.values.to_numpy().view(np.uint64)), distance)
                rows.append(list(zip(u.view(np.int64).tolist(), v.view(np.int64).tolist())))
            yield pa.array(rows, pa.list_(pa.struct([("u", pa.int64()), ("v", pa.int64())])))

    run = F.arrow_udf(links, "array<struct<u:bigint,v:bigint>>")
    return buckets.select(F.explode(run("all")).alias("link")).select("link.*").distinct()


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links (u, v) between distinct fingerprints that connect all at most ``distance`` bits apart.

    With ``distance`` < 4, two such fingerprints differ by at most one bit in one
    of two segments (one segment for ``distance`` 1), so they share a variant of
    that segment with one bit wiped out. Variants are joined by equality and the
    distance is verified within each bucket. Where more than PAIRED_BUCKET
    fingerprints share a variant, comparing them would grow with the square of
    their number; those are matched by all their variants with ``distance`` bits
    wiped out of the whole. All that share such a variant are within the
    distance, so linking each to the smallest loses nothing.
    """
    if not 1 <= distance <= 3:
        raise ValueError("distance must be 1, 2 or 3")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.repartition(tasks, "simhash").select(
        "simhash", F.explode(_variants(F.col("simhash"), 1 if distance == 1 else 2)).alias("key"))
    counts = stored(variants.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "variant-buckets")
    shared = stored(variants.join(counts.hint("merge"), "key"), "variant-members")
    few = (shared.where(F.col("n") <= PAIRED_BUCKET).groupBy("key")
           .agg(F.collect_list("simhash").alias("all")))  # at most PAIRED_BUCKET each
    crowded = shared.where(F.col("n") > PAIRED_BUCKET).select("simhash").distinct()
    wiped = crowded.select("simhash", F.lit(0).cast("long").alias("mask"), F.lit(-1).alias("bit"))
    for _ in range(distance):
        wiped = (wiped.where("bit < 63").select("simhash", "mask", F.explode(F.expr("sequence(bit + 1, 63)")).alias("bit"))
                 .select("simhash", F.expr("mask | shiftleft(1L, bit)").alias("mask"), "bit"))
    keyed = wiped.select("simhash", "mask", F.col("simhash").bitwiseAND(F.bitwise_not("mask")).alias("rest"))
    least = keyed.groupBy("mask", "rest").agg(F.min("simhash").alias("u"), F.count("*").alias("n")).where("n > 1")
    stars = keyed.join(least.drop("n"), ["mask", "rest"]).select("u", F.col("simhash").alias("v")).where("u < v")
    return _bucket_links(few, distance).union(stars.distinct())


def _fingerprint_roots(rows: DataFrame, distance: int) -> DataFrame:
    """(simhash, root) for each distinct fingerprint: equal roots belong to one group."""
    prints = stored(rows.select("simhash").distinct(), "distinct-fingerprints")
    roots = connected_components(close_pairs(prints, distance)).withColumnRenamed("node", "simhash")
    return stored(prints.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash")),
                  "fingerprint-roots")


def near_duplicate_groups(docs: DataFrame, words: int, distance: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Every row with its fingerprint and its group of near duplicates.

    Fingerprints at most ``distance`` bits apart are linked; component_id is the
    smallest id that a row reaches over any number of links, its own included.
    Null and empty texts have fingerprint 0 and are linked like others. Null ids
    are passed over when the smallest is taken. Returns the columns of ``docs``
    without the text, and fingerprint (16 hex digits) and component_id; input
    columns with these names are replaced. Repeated rows stay repeated.
    """
    others = other_columns(docs, [text_col, "fingerprint", "component_id"])
    packed = docs.select(F.struct(*map(column, others)).alias("row"), column(id_col).alias("id"),
                         column(text_col).alias("text"))
    rows = stored(with_fingerprints(packed, words).drop("text"), "fingerprints")
    roots = _fingerprint_roots(rows, distance)
    firsts = stored(rows.groupBy("simhash").agg(F.min("id").alias("id")), "first-ids").join(roots, "simhash")
    smallest = firsts.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = stored(roots.join(smallest, "root"), "fingerprint-groups")
    return (rows.join(groups, "simhash")
            .select("row.*", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int, distance: int, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Of rows that share this id, one stays. A row without an id stays only where
    no row of its group has one.
    """
    packed = docs.select(F.struct(*map(column, docs.columns)).alias("row"), column(text_col).alias("text"),
                         F.monotonically_increasing_id().alias("row_no"))
    rows = stored(with_fingerprints(packed, words).drop("text"), "fingerprinted-rows")
    keys = rows.select("simhash", F.struct(F.col("row").getField(id_col).isNull(), F.col("row").getField(id_col),
                                           "row_no").alias("place"))
    firsts = keys.join(_fingerprint_roots(rows, distance), "simhash").groupBy("root").agg(F.min("place").alias("first"))
    kept = stored(firsts.select("first.row_no"), "kept-rows")
    return rows.join(kept.hint("merge"), "row_no", "left_semi").select("row.*")
