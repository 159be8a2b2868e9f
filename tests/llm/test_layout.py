"""Sharding, packing and decontamination: exact round trips and brute force."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import decontamination, packing, sharding
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_are_contiguous_and_balanced(spark, documents):
    rnd = random.Random(2)
    rows = [(i, "ü" * rnd.randrange(200)) for i in range(500)]
    got = sharding.shard_by_bytes(documents(*rows, clashes=True), 7).select("doc_id", "size", "text_crc32", "shard", "slot").collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in rows)
    by_shard = defaultdict(list)
    for r in sorted(got, key=lambda r: r.doc_id):
        by_shard[r.shard].append(r)
    assert [r.shard for r in sorted(got, key=lambda r: r.doc_id)] == sorted(r.shard for r in got)
    assert all([r.slot for r in rows] == list(range(len(rows))) for rows in by_shard.values())
    sizes = [sum(r.size for r in rows) for rows in by_shard.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 2 * 408


def test_shards_of_odd_rows(spark, documents):
    got = sharding.shard_by_bytes(documents(*ODD), 3).collect()
    assert len(got) == len(ODD) and {r.size for r in got if r.doc_id in (1, 2)} == {8}
    assert sharding.shard_by_bytes(documents((1, "x")).limit(0), 3).count() == 0


def check_packing(rows, pieces, tokenizer_file, length):
    """Every id lies in exactly one piece, and sequences have no gaps."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    whole = Counter()
    for r in rows:
        whole[r[0], np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()] += 1
    starts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        starts[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for (doc_id, ids), n in whole.items():
        covered = Counter()
        for p in starts[doc_id]:
            if p.doc_tokens == len(ids) // 4 and ids[4 * p.start:4 * (p.start + p.length)] == bytes(p.ids):
                covered.update(range(p.start, p.start + p.length))
        assert set(covered) == set(range(len(ids) // 4)) and set(covered.values()) == {n}
    for number, parts in sequences.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at == length or number == max(sequences)


def test_packing_round_trip(spark, documents, tokenizer_file):
    rnd = random.Random(3)
    rows = [(100 + i, " ".join(rnd.choice(["Hello,", "wörld", "it's", "x9", "…"]) for _ in range(rnd.randrange(300))),
             rnd.choice(["a", "b", "b", "b", None])) for i in range(120)] + [r for r in ODD if r[0]]
    pieces = packing.pack(documents(*rows, clashes=True), tokenizer_file, 2, length=256, quantum=32).collect()
    check_packing(rows, pieces, tokenizer_file, 256)


def test_every_sequence_keeps_the_mixture(spark, documents, tokenizer_file):
    rows = [(i, "word " * 99, "large" if i % 4 else "small") for i in range(400)]
    pieces = packing.pack(documents(*rows), tokenizer_file, 2, length=1000, quantum=50).collect()
    small = Counter()
    for p in pieces:
        small[p.sequence_id] += p.length * (p.source == "small")
    assert all(abs(small[s] - 250) <= 50 for s in range(max(small)))
    even = packing.pack(documents(*rows), tokenizer_file, 2, 1000, 50, {"small": 0.5, "large": 0.5}).collect()
    assert all(abs(sum(p.length for p in even if p.sequence_id == s and p.source == "small") - 500) <= 50 for s in range(15))


def test_word_encoder_agrees_with_the_tokenizer(tokenizer_file):
    encoder, tokenizer = packing.word_encoder(open(tokenizer_file, encoding="utf-8").read()), Tokenizer.from_file(tokenizer_file)
    rnd = random.Random(4)
    texts = ["".join(rnd.choice("aAéÉß'.,s-1İΣ́\n\t #ſtT日") for _ in range(rnd.randrange(30))) for _ in range(3000)]
    for text in [*texts, "It's I'LL don't,.. a.b,c", "<|endoftext|> a<|ENDOFTEXT|>b", "ΟΔΟΣ.", "\x1c \x85 ​"]:
        ids = np.frombuffer(encoder.encode(text, 2), encoder.dtype).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2], text


def test_letters_that_fall_into_letter_and_mark_leave_other_words_right(tokenizer_file):
    encoder, tokenizer = packing.WordEncoder(open(tokenizer_file, encoding="utf-8").read()), Tokenizer.from_file(tokenizer_file)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    for letter in "\u09df\u09dc\u0958\ufb2a":
        text = " ".join([*words[:32], letter, f"x{letter}y", *words[32:]])
        words = [word + "z" for word in words]
        for again in (text, " ".join(reversed(text.split(" ")))):
            ids = np.frombuffer(encoder.encode(again, 2), encoder.dtype).tolist()
            assert ids == tokenizer.encode(again, add_special_tokens=False).ids + [2], again


def test_benchmark_text_is_found_wherever_it_stands(spark, documents):
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([0, 1, 2, 3, 5, 9, 14])))) for i in range(12)] + [(3, None), (None, "only here now")]
    docs = [(i, rnd.choice([" ", ", "]).join(rnd.choices(words, k=rnd.randrange(60)))) for i in range(50)]
    docs += [(50 + i, f"{t} {t} Extra") for i, t in items[:12] if i is not None] + [(90, "so ONLY-here, now!"), *((100 + (r[0] or 0), *r[1:]) for r in ODD)]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, text in items:
        w = split.findall((text or "").lower())
        size = min(4, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k:k + size])].add(i)
    expected = Counter()
    for row in docs:
        w, hit, found = split.findall((row[1] or "").lower()), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= own
        expected[row[0], len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None)), bool(hit)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_text(documents(*docs, clashes=True), benchmark, 4)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got.collect()) == expected
    clean = decontamination.drop_contaminated(documents(*docs), benchmark, 4)
    assert Counter(r.doc_id for r in clean.collect()) == Counter(r[0] for r in expected.elements() if not r[4])


def test_decontamination_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_text(documents((1, "a b")), none, 4).where("contaminated").count() == 0
    assert decontamination.drop_contaminated(documents((1, "a b")).limit(0), none, 4).count() == 0
