"""Spelling variants: words one letter apart, each led to the more frequent form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import column, lower_ascii, stored

#: Maximal runs of Latin letters.
WORD = "[A-Za-zÀ-ÿ]+"
#: Words of one index; those of a crowded part are dealt to several.
INDEX_WORDS = 2048
_QUERIES_AT_ONCE = 512
_REMEMBERED_WORDS = 100_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): each word of at least ``min_letters`` letters that ``docs`` hold ``min_count`` times or more.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower
    case. Null and empty texts have none.
    """
    find = re.compile(WORD).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                               names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in find(text.as_py() or "") if len(w) >= min_letters)
                if len(counts) > _REMEMBERED_WORDS:
                    yield rows()
        yield rows()

    lowered = docs.select(lower_ascii(column(text_col)).alias("text"))
    return (lowered.mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class PositionIndex:
    """For each position and letter, the set of words with that letter there, one bit for each word.

    Takes (-frequency, word, part) in ascending order, so the lowest bit of a set is
    its most frequent word. The words have ``short`` or ``short`` + 1 letters.
    """

    def __init__(self, entries: list[tuple[int, str, int]], parts: int, short: int):
        words = [word for _, word, _ in entries]
        self.short, self.bits = short, -(-len(words) // 64) * 64
        letters = _letters(words, short + 1) + (np.arange(short + 1) << 32)
        self.places, rows = np.unique(letters, return_inverse=True)
        self.slices = self._sets(rows.reshape(letters.shape), len(self.places) + 1)  # the last set stays empty
        self.members = self._sets(np.array([[part] for _, _, part in entries]), parts)
        self.of_short, self.of_long = self._sets(np.array([[len(w) - short] for w in words]), 2)

    def _sets(self, rows: np.ndarray, n: int) -> np.ndarray:
        """``n`` sets; word i is in those that row i of ``rows`` names."""
        flags = np.zeros((n, self.bits), bool)
        flags[rows, np.arange(len(rows))[:, None]] = True
        return np.packbits(flags, 1, "little").view("<u8")

    def _slices_of(self, letters: np.ndarray, shift: int) -> np.ndarray:
        """Which set has each letter ``shift`` positions further on."""
        wanted = letters + (np.arange(shift, letters.shape[1] + shift) << 32)
        rows = np.searchsorted(self.places, wanted)
        return np.where(self.places[np.minimum(rows, len(self.places) - 1)] == wanted, rows, len(self.places))

    def near(self, words: list[str], parts: np.ndarray, apart: np.ndarray) -> np.ndarray:
        """The set of words one edit away from each of ``words``, which are equally long, within its part.

        Letter by letter, ``same`` holds the words without an error so far, the other
        sets those with one: a replaced letter, or one more or less, which shifts
        the position that is compared. Where ``apart`` is true, words that share the
        first half are left out.
        """
        size, letters = len(words[0]), _letters(words, len(words[0]))
        here, after, before = (self._slices_of(letters, shift) for shift in (0, 1, -1))
        same = self.members[parts]
        replaced, longer, shorter = (np.zeros_like(same) for _ in range(3))
        for i in range(size):
            if i == self.short // 2:
                excluded = np.where(apart[:, None], same, 0)
            match = self.slices[here[:, i]]
            if size == self.short:
                longer = (longer | same) & self.slices[after[:, i]]
                replaced = (replaced & match) | (same & ~match)
            else:
                shorter = (shorter & self.slices[before[:, i]]) | same
            same = same & match
        if size == self.short:
            return ((replaced & self.of_short) | ((longer | same) & self.of_long)) & ~excluded
        return shorter & self.of_short & ~excluded


def _letters(words: list[str], size: int) -> np.ndarray:
    return np.array(words, f"<U{size}").view("<u4").reshape(-1, size).astype(np.int64)


def _search(index: list[tuple[int, str, int]], queries: list[tuple[str, int, bool]], parts: int,
            short: int) -> Iterator[pa.RecordBatch]:
    """(word, n_near, best) for each query that has words near it."""
    index.sort()
    sets = PositionIndex(index, parts, short)
    for size in (short, short + 1):
        sized = [q for q in queries if len(q[0]) == size]
        for at in range(0, len(sized), _QUERIES_AT_ONCE):
            words, part, apart = zip(*sized[at:at + _QUERIES_AT_ONCE])
            found = sets.near(list(words), np.array(part), np.array(apart))
            hit = np.nonzero(found.any(1))[0]
            found = found[hit]
            first = (found != 0).argmax(1)
            lowest = found[np.arange(len(hit)), first]
            best = first * 64 + np.log2((lowest & (~lowest + np.uint64(1))).astype(float)).astype(int)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[i] for i in hit], pa.string()), pa.array(np.bitwise_count(found).sum(1).astype(np.int64)),
                 pa.array([index[b][0] for b in best], pa.int64()), pa.array([index[b][1] for b in best], pa.string())],
                names=["word", "n_near", "rarity", "form"])


def _search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches the parts of a partition, sorted by length and part with the indexed words first."""
    index: list[tuple[int, str, int]] = []
    queries: list[tuple[str, int, bool]] = []
    number, last = 0, None
    for batch in batches:
        for short, part, apart, indexed, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (short, part) != last:
                if last and (short != last[0] or len(queries) >= INDEX_WORDS):
                    yield from _search(index, queries, number + 1, last[0])
                    index, queries, number = [], [], -1
                number, last = number + (last is not None), (short, part)
            elif len(queries) >= 4 * INDEX_WORDS:
                yield from _search(index, queries, number + 1, short)
                queries = []
            queries.append((word, number, apart))
            if indexed:
                index.append((-n, word, number))
    if last:
        yield from _search(index, queries, number + 1, last[0])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, rarity, form) of the words (word, n) that have others one edit away.

    One edit leaves the first or the second half of a word as it is, so only words
    that share a half are compared: each is in two parts with words as long as it or
    one letter longer, and in two with those one letter shorter. In a crowded part
    every word is looked up in several indexes, each in a task of its own.
    """
    size, half = F.char_length("word"), F.floor(F.col("short") / 2).cast("int")
    parts = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short"))
             .select("*", F.inline(F.array(
                 F.struct(F.concat(F.lit("<"), F.substring("word", F.lit(1), half)).alias("part"), F.lit(False).alias("apart")),
                 F.struct(F.concat(F.lit(">"), F.expr("right(word, short - floor(short / 2))")).alias("part"),
                          F.lit(True).alias("apart"))))))
    key = ["short", "part"]
    several = F.ceil(F.count("*") / INDEX_WORDS).cast("int")
    crowded = parts.groupBy(*key).agg(several.alias("indexes")).where("indexes > 1")
    dealt = (parts.join(crowded, key, "left")
             .withColumn("index", F.explode(F.sequence(F.lit(0), F.coalesce("indexes", F.lit(1)) - 1)))
             .withColumn("indexed", F.pmod(F.xxhash64("word"), F.coalesce("indexes", F.lit(1))) == F.col("index"))
             .withColumn("part", F.concat("part", F.lit(" "), "index")))
    return (dealt.repartition(*key).sortWithinPartitions(*key, F.desc("indexed"))
            .select(*key, "apart", "indexed", "word", "n")
            .mapInArrow(_search_parts, "word string, n_near bigint, rarity bigint, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best"))
            .select("word", "n_near", "best.*"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), which has no cycles: root is where the forms of a word end.

    Every turn doubles how far each word sees, so chains take a number of turns
    that grows with the logarithm of their length.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        seen = stored(roots.join(onward, "root", "left"), "word-roots")
        if seen.where("further is not null").isEmpty():
            return roots
        roots = seen.select("word", F.coalesce("further", "root").alias("root"))


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word (word, n) with its preferred spelling.

    Words are near if one inserted, deleted or replaced letter turns one into the
    other. ``form`` is the most frequent near word, the first in code-point order of
    equally frequent ones, if it is at least ``times`` as frequent as the word, else
    null; ``form_n`` is its frequency. ``root`` is reached from the word by following
    the forms to the last. ``n_near`` counts the near words. Words are distinct and
    not null; an empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    trusted = -F.col("rarity") >= times * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(trusted, F.col("form")).alias("form"), F.when(trusted, -F.col("rarity")).alias("form_n")), "word-forms")
    return (found.join(last_forms(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
