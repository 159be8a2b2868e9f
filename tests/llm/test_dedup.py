"""Exact, near and line deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cohortlens import session
from cohortlens.llm import components, exact_dedup, line_dedup, simhash
from tests.llm.conftest import ODD

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def new_index(spark, path=None):
    return exact_dedup.DigestIndex(spark, path or session.new_output_dir(spark, "index"), buckets=4)


def test_exact_duplicates_of_odd_rows(spark, documents):
    got = exact_dedup.deduplicate(documents(*ODD), new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    groups = defaultdict(list)
    for row in ODD:
        groups[(row[1] or "").translate(LOWER)].append(row[0])
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert Counter(map(tuple, got)) == Counter(expected)


def test_index_outlives_a_delivery(spark, documents):
    path = session.new_output_dir(spark, "index")
    exact_dedup.deduplicate(documents((1, "old"), (2, "Old")), new_index(spark, path))
    second = exact_dedup.deduplicate(documents((3, "OLD"), (4, "new")), new_index(spark, path))
    assert {(r.doc_id, r.keep_id, r.kept) for r in second.collect()} == {(3, 2, False), (4, 4, True)}
    exact_dedup.deduplicate(documents((3, "OLD"), (4, "new")), new_index(spark, path))
    assert new_index(spark, path).rows().count() == 2


def test_components_of_random_graphs(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(1000, 1060)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    parent = {n: n for e in edges for n in e if e[0] != e[1]}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for u, v in edges:
        if u != v:
            a, b = sorted((root(u), root(v)))
            parent[b] = a
    assert got == {n: root(n) for n in parent}


@pytest.mark.parametrize("paired_bucket", [512, 2])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_pairs_lose_no_link(spark, monkeypatch, paired_bucket, distance):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired_bucket)
    rnd = random.Random(distance)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for p in list(prints):  # chains of fingerprints, each some bits from the last
        for _ in range(4):
            for _ in range(rnd.randrange(1, distance + 2)):
                p ^= 1 << rnd.randrange(64)
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "simhash long"), distance)
    roots = dict(components.connected_components(links).collect())
    parent = {p: p for p in signed}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for u in signed:
        for v in signed:
            if u < v and ((u ^ v) & (2**64 - 1)).bit_count() <= distance:
                a, b = sorted((root(u), root(v)))
                parent[b] = a
    assert {p: roots.get(p, p) for p in signed} == {p: root(p) for p in signed}


def test_near_duplicate_groups_of_odd_rows(spark, documents):
    groups = simhash.near_duplicate_groups(documents(*ODD, clashes=True), 3, 2)
    got = {(r.doc_id, r.component_id) for r in groups.collect()}
    assert {(1, 1), (2, 1), (3, 1), (9, 1), (6, 6), (7, 6), (8, 6), (None, None), (4, 4), (5, 5)} == got
    assert {r.fingerprint for r in groups.where("doc_id = 2").collect()} == {"0" * 16}


def test_one_row_of_each_group_stays(spark, documents):
    docs = documents(*ODD, clashes=True)
    kept = simhash.keep_one_of_each_group(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, 5, 6, None]


@pytest.mark.parametrize("bits", [27, 6])
def test_repeated_lines(spark, documents, bits):
    rnd = random.Random(1)
    lines = [f"line {i}" for i in range(30)] + ["", "  ", "É", "é"]
    rows = [(i, "\n".join(rnd.choice(["{}", " {}\t", "{} "]).format(rnd.choice(lines)) for _ in range(rnd.randrange(8))))
            for i in range(40)] + ODD
    docs_with = Counter(key for r in rows for key in {x.strip(" \t\n\x0b\x0c\r").translate(LOWER) for x in (r[1] or "").split("\n")})
    expected = Counter()
    for r in rows:
        all_lines = (r[1] or "").split("\n")
        left = [x for x in all_lines if not (k := x.strip(" \t\n\x0b\x0c\r").translate(LOWER)) or docs_with[k] < 3]
        expected[r[0], "\n".join(left), len(all_lines), len(all_lines) - len(left)] += 1
    got = line_dedup.drop_repeated_lines(documents(*rows, clashes=True), 3, bits=bits)
    assert Counter(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) == expected


def test_first_of_repeated_lines_can_stay(spark, documents):
    rows = documents((3, "x\na"), (1, "a\nb\nA"), (2, "a"))
    got = line_dedup.drop_repeated_lines(rows, 2, keep_first=True)
    assert {(r.doc_id, r.text) for r in got.collect()} == {(1, "a\nb"), (2, ""), (3, "x")}


def test_empty_tables(spark, documents):
    empty = documents((1, "x")).limit(0)
    assert exact_dedup.deduplicate(empty, new_index(spark)).count() == 0
    assert simhash.near_duplicate_groups(empty, 3, 2).count() == 0
    assert simhash.keep_one_of_each_group(empty, 3, 2).columns == empty.columns
    assert line_dedup.drop_repeated_lines(empty, 2).count() == 0
