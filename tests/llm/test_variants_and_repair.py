"""Spelling variants, conversation repair and quality rules against plain versions on small rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import conversation_repair, quality_rules, spelling

from .conftest import ODD


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:]


def test_spelling_forms_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(1, 7))): rnd.randint(1, 60) for _ in range(900)}
    words |= {"a" * 300: 9, "a" * 301: 4, "a" * 302: 2, "b" + "a" * 299: 9}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    forms = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(forms[w]) if forms[w] else w

    got = spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def test_words_of_a_crowded_part_are_looked_up_in_every_index(spark):
    rnd = random.Random(6)
    words = {"same" + "".join(rnd.choice("abcdefghijklmnop") for _ in range(4)): 5 for _ in range(7000)}
    assert len(words) > 3 * spelling.INDEX_WORDS
    got = {r.word: r.n_near for r in spelling.spelling_forms(
        spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    holes = Counter((i, w[:i] + w[i + 1:]) for w in words for i in range(8))
    assert got == {w: sum(holes[i, w[:i] + w[i + 1:]] - 1 for i in range(8)) for w in words}


def test_words_of_odd_texts(spark, documents):
    docs = documents(*ODD, (10, "Same-word sameword wordÉ wordÉ wordé"), clashes=True)
    got = {r.word: r.n for r in spelling.count_words(docs, min_letters=4, min_count=2).collect()}
    assert got == {"word": 30_001, "same": 5, "text": 4, "here": 4, "wordÉ": 2}
    assert spelling.spelling_forms(spelling.count_words(documents())).count() == 0


def least_edits(codes: str) -> tuple[int, str]:
    """The cheapest edits of a conversation, turn by turn over all states."""
    best = {conversation_repair.EMPTY: (0, "")}
    for code in [*codes, ""]:
        for _ in range(4):
            for edit, cost, a, b in conversation_repair._INSERTS:
                if a in best:
                    way = best[a][0] + cost, best[a][1] + edit
                    best[b] = min(best.get(b, way), way)
        if code:
            ways = [(b, (best[a][0] + cost, best[a][1] + edit))
                    for edit, cost, a, b in conversation_repair._EDITS[code] if a in best]
            best = {b: min(way for c, way in ways if c == b) for b, _ in ways}
    return min(best[end] for end in (conversation_repair.EMPTY, conversation_repair.ASSISTANT) if end in best)


def test_two_searches_find_the_least_cheapest_edits():
    rnd = random.Random(7)
    for size in range(60):
        codes = "".join(rnd.choice("suauauauaxbdSUA") for _ in range(size % 20))
        assert conversation_repair.cheapest_edits(codes) == least_edits(codes)


def test_long_conversations_are_repaired_as_a_whole(spark):
    rnd = random.Random(8)  # made-up turns, some damaged
    turns = [(c, t, rnd.choice(["user", "assistant"]) if rnd.random() < .2 else ["user", "assistant"][t % 2],
              f"Turn {t}" + rnd.choice("....,")) for c, size in ((1, 700), (2, 3), (3, 260)) for t in range(size)]
    repairs = conversation_repair.find_repairs(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: (r.cost, r.audit) for r in conversation_repair.repair_summary(repairs).collect()}
    for c in (1, 2, 3):
        codes = "".join(r[0] if x[-1] == "." else r[0].upper() for i, _, r, x in turns if i == c)
        assert got[c] == least_edits(codes)


def test_repair_of_odd_turns(spark):
    turns = spark.createDataFrame(  # made-up turns, each odd in its own way
        [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes"), (None, None, None, None),
         (None, 4, "robot", "Beep."), (2, 1, "", " \t"), (3, 1, "assistant", "Only an answer.")],
        "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "2 as conversation")
    repairs = conversation_repair.find_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_summary(repairs).collect()}
    assert got == {1: (2, 0, 1, 1, 1, 7, "KDK"), None: (0, 1, 0, 0, 1, 8, "DD"), 2: (0, 1, 0, 0, 0, 4, "D"),
                   3: (0, 0, 0, 0, 0, 3, "IK")}
    left = conversation_repair.repaired_turns(turns, repairs).orderBy("conv_id", "part", "block", "place").collect()
    assert [(r.conv_id, r.role, r.text) for r in left] == [
        (1, "user", "Hi."), (1, "assistant", "Yes"), (3, "user", ""), (3, "assistant", "Only an answer.")]
    assert conversation_repair.find_repairs(turns.limit(0)).count() == 0


def plain_measures(text: str) -> tuple[int, ...]:
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


@pytest.mark.parametrize("text", ["", " \n\t", "one", "a b c a b c", "x x x x x", "é # <b>\n\na b\na b\n a b c", "a b c d " * 999])
def test_measures_of_a_text(text):
    assert quality_rules.measure(text.encode())[:5] == plain_measures(text)


def test_votes_tell_good_from_bad_without_labels(spark, documents):
    rnd = random.Random(9)

    def prose(n):
        return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 8))) for _ in range(n)).capitalize() + "."

    good = [(i, "\n".join(prose(20) for _ in range(5))) for i in range(60)]
    noisy = [(100 + i, prose(90).replace(" ", " | ").upper()) for i in range(8)]
    marked = [(200 + i, prose(90).replace(" ", " ### ")) for i in range(8)]
    rows = quality_rules.with_measures(documents(*good, *noisy, *marked, *ODD, clashes=True))
    got = quality_rules.with_verdict(rows.withColumn("votes", rows["kept"])).collect()
    assert {r.doc_id for r in got if r.kept} == {i for i, _ in good}
    assert len(got) == 76 + len(ODD) and {r.doc_id for r in got if r.base_failed} == {row[0] for row in ODD}
    assert quality_rules.with_verdict(quality_rules.with_measures(documents())).count() == 0


def test_a_rule_that_sees_little_counts_little():
    rnd = np.random.default_rng(1)
    good = rnd.random(4000) < 0.8
    sharp = np.where(good[:, None], rnd.random((4000, 3)) < 0.98, rnd.random((4000, 3)) < 0.2)
    blind = rnd.random((4000, 1)) < 0.9
    cast = np.where(np.hstack([sharp, blind]), 1, -1)
    model = quality_rules.estimate(cast, np.ones(4000))
    assert ((model.quality(cast) >= 0.5) == good).mean() > 0.95
    assert abs(model.right[0, 3] + model.right[1, 3] - 1) < 0.05
