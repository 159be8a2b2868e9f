"""Scoring documents by how well each word can be told from the words on both sides."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.tables import block_row, block_value, column, merged_blocks, other_columns, stored

#: Words on each side that the network sees.
REACH = 2
#: Frequent words have an input of their own; the rest share what is left.
_INPUTS, _OWN_INPUTS = 1280, 1024
_HIDDEN = 16
#: Each class is cut into 2 ** _GROUP_BITS groups of words at most.
_GROUP_BITS = 7
_AT_ONCE = 8192
#: Masked words in a task's first step of training; steps grow with the words that the task has seen.
_FIRST_STEP = 1024
#: Bytes of text whose distinct words are looked up together; larger chunks repeat fewer words.
_CHUNK_BYTES = 16 << 20
#: Training passes; each masks its own part of the words, and together they mask every word once.
ROUNDS = 2


@dataclass
class Vocabulary:
    """Words ranked by class, the most frequent first: the first rank of each class, its words and their occurrences.

    Words of a class are equally frequent within a factor of two. The upper bits
    of a word's place in its class give its group, the lower ones the word.
    """

    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        depths = np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(np.int64)
        self.bits = np.maximum(depths - _GROUP_BITS, 0)
        self.groups = -(-self.sizes >> self.bits)

    def windows(self, ranks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The inputs around each word of texts with so many words; the last input stands for a text's ends."""
        at = np.arange(len(ranks)) + REACH * (np.repeat(np.arange(len(sizes)), sizes) + 1)
        padded = np.full(len(ranks) + REACH * (len(sizes) + 1), _INPUTS - 1, np.int16)
        padded[at] = np.where(ranks < _OWN_INPUTS, ranks, _OWN_INPUTS + ranks % (_INPUTS - _OWN_INPUTS - 1))
        return np.stack([padded[at + i] for i in range(-REACH, REACH + 1) if i], 1)

    def by_class(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """An order that puts words of a class together; in that order, their classes and places there; and where classes end."""
        classes = (np.searchsorted(self.starts, ranks, "right") - 1).astype(np.int8)
        order = np.argsort(classes, kind="stable")
        classes = classes[order].astype(np.int64)
        ends = np.cumsum(np.bincount(classes, minlength=len(self.starts)))
        return order, classes, (ranks[order] - self.starts[classes]).astype(np.int32), ends


class WindowNetwork:
    """Predicts a word from the words around it: its class, its group there, then each bit of its place in the group.

    All three see the hidden layer. A bit is only predicted where the vocabulary has
    words on both sides of it, so the probabilities of all words sum to one.
    """

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        self.vocabulary = vocabulary
        bits, groups = vocabulary.bits, vocabulary.groups
        ends = len(groups) + np.cumsum(groups)
        self.groups = [slice(end - size, end) for end, size in zip(ends, groups)]
        self.bits = [slice(end - size, end) for end, size in zip(np.cumsum(bits), bits)]
        outputs, turns = len(groups) + int(groups.sum()), int(bits.sum())
        self.shapes = ((2 * REACH * _INPUTS, _HIDDEN), (_HIDDEN,), (_HIDDEN, outputs), (outputs,), (_HIDDEN, turns), (turns,))
        if weights is None:
            weights = np.zeros(sum(int(np.prod(s)) for s in self.shapes))
            embedding, _, output, prior, _, _ = self._split(weights)
            random = np.random.default_rng(0)
            embedding[:], output[:] = random.normal(0, 0.1, embedding.shape), random.normal(0, 0.1, output.shape)
            prior[:len(groups)] = np.log(vocabulary.counts / max(1, vocabulary.counts.sum()))
            for own, size, low in zip(self.groups, vocabulary.sizes, bits):
                first = np.arange(own.stop - own.start) << low
                prior[own] = np.log((np.minimum(size, first + (1 << low)) - first) / size)
        self.weights = weights.astype(np.float32)
        self.squares = np.full(len(self.weights), 1e-6, np.float32)
        self.gradient, self.scratch = np.empty((2, len(self.weights)), np.float32)
        self.embedding, self.bias, self.output, self.prior, self.turns, self.leaning = self._split(self.weights)

    def _split(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([int(np.prod(s)) for s in self.shapes])[:-1]
        return [part.reshape(shape) for part, shape in zip(np.split(flat, ends), self.shapes)]

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        hidden = self.bias + self.embedding.take(inputs[0], 0)
        for row in inputs[1:]:
            hidden += self.embedding.take(row, 0)
        return np.tanh(hidden, out=hidden)

    def _choose(self, hidden: np.ndarray, options: slice, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-probability of the chosen option of each word, and the probabilities of all."""
        scores = hidden @ self.output[:, options]
        scores += self.prior[options]
        scores -= scores.max(1, keepdims=True)
        logs = scores[np.arange(len(chosen)), chosen]
        np.exp(scores, out=scores)
        totals = scores @ np.ones(scores.shape[1], np.float32)
        scores /= totals[:, None]
        return logs - np.log(totals), scores

    def _turn(self, hidden: np.ndarray, places: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """For words of one class: 1 or -1 for each lower bit (0 if not open), and how far the network leans to that side."""
        below = np.arange(self.vocabulary.bits[own], dtype=np.int32)
        upper = places[:, None] >> below
        sides = (2 * (upper & 1) - 1).astype(np.float32)
        sides *= (upper | 1) << below < self.vocabulary.sizes[own]
        return sides, sides * (hidden @ self.turns[:, self.bits[own]] + self.leaning[self.bits[own]])

    def _classes(self, places: np.ndarray, ends: np.ndarray):
        """Each class with several words: its number, where its words lie, and their places and groups."""
        for own, (begin, end) in enumerate(zip([0, *ends], ends)):
            if begin < end and self.vocabulary.sizes[own] > 1:
                yield own, slice(begin, end), places[begin:end], places[begin:end] >> self.vocabulary.bits[own]

    def log_probabilities(self, windows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        order, classes, places, ends = self.vocabulary.by_class(ranks)
        hidden = self._hidden(input_rows(windows[order]))
        logs, _ = self._choose(hidden, slice(len(ends)), classes)
        for own, some, place, group in self._classes(places, ends):
            logs[some] += self._choose(hidden[some], self.groups[own], group)[0]
            if self.vocabulary.bits[own]:
                sides, toward = self._turn(hidden[some], place, own)
                logs[some] -= (np.log1p(np.exp(-np.clip(toward, -30, 30))) * np.abs(sides)).sum(1)
        result = np.empty(len(ranks))
        result[order] = logs
        return result

    def learn(self, windows: np.ndarray, ranks: np.ndarray, rate: float) -> None:
        """One step of AdaGrad on the masked words given by their windows."""
        order, classes, places, ends = self.vocabulary.by_class(ranks)
        inputs = input_rows(windows[order])
        hidden = self._hidden(inputs)
        back, gradient, scratch = np.zeros_like(hidden), self.gradient, self.scratch
        gradient[:] = 0
        embedding, bias, output, prior, turns, leaning = self._split(gradient)

        def correct(some: slice, options: slice, chosen: np.ndarray) -> None:
            error = self._choose(hidden[some], options, chosen)[1]
            error[np.arange(len(chosen)), chosen] -= 1
            back[some] += error @ self.output[:, options].T
            output[:, options] = hidden[some].T @ error
            prior[options] = error.sum(0)

        correct(slice(None), slice(len(ends)), classes)
        for own, some, place, group in self._classes(places, ends):
            correct(some, self.groups[own], group)
            if self.vocabulary.bits[own]:
                sides, toward = self._turn(hidden[some], place, own)
                missed = -sides / (1 + np.exp(np.clip(toward, -30, 30)))
                back[some] += missed @ self.turns[:, self.bits[own]].T
                turns[:, self.bits[own]] = hidden[some].T @ missed
                leaning[self.bits[own]] = missed.sum(0)
        back *= 1 - hidden * hidden
        bias += back.sum(0)
        for row in inputs:
            np.add.at(embedding.reshape(-1), (row[:, None] * _HIDDEN + np.arange(_HIDDEN)).ravel(), back.ravel())
        gradient /= len(ranks)
        self.squares += np.multiply(gradient, gradient, out=scratch)
        gradient /= np.sqrt(self.squares, out=scratch)
        gradient *= rate
        self.weights -= gradient


def input_rows(windows: np.ndarray) -> np.ndarray:
    """The embedding's row for each place of the windows, one array a place."""
    return windows.T.astype(np.int64, order="C") + _INPUTS * np.arange(2 * REACH)[:, None]


def split_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of (row, text): its rows, its distinct words, and its texts as numbers of these words.

    Words are split at ASCII white space, with A-Z in lower case.
    """
    known: dict[bytes, int] = {}
    rows: list[pa.Array] = []
    texts: list[np.ndarray] = []

    def chunk() -> pa.RecordBatch:
        ids, own = np.concatenate(texts), pa.concat_arrays(rows)
        sizes = np.array([len(t) for t in texts], np.int64)
        planes = ids.view(np.uint8).reshape(-1, 4).T  # equal bytes of all numbers side by side pack best
        packed = pa.compress(planes.tobytes(), codec="zstd", asbytes=True)
        row = [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), pa.array([sizes.tobytes()], pa.binary()),
               pa.array([packed], pa.binary()), pa.array([list(known)], pa.list_(pa.binary())),
               pa.array([np.bincount(ids, minlength=len(known))], pa.list_(pa.int64()))]
        for part in (known, rows, texts):
            part.clear()
        return pa.RecordBatch.from_arrays(row, names=["rows", "sizes", "ids", "words", "counts"])

    size = 0
    for batch in batches:
        begin = 0
        for i, text in enumerate(batch.column(1)):
            data = text.as_py() or b""
            texts.append(np.array([known.setdefault(w, len(known)) for w in data.lower().split()], np.int32))
            size += len(data)
            if size >= _CHUNK_BYTES:
                rows.append(batch.column(0)[begin:i + 1])
                yield chunk()
                begin, size = i + 1, 0
        if begin < batch.num_rows:
            rows.append(batch.column(0)[begin:])
    if texts:
        yield chunk()


def ranked_words(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """The texts of (row, text) in chunks with the rank of every word, and the vocabulary.

    Every distinct word is counted exactly. The words stay in tables, whatever
    their number; only the sizes of the classes, 63 at most, go through the driver.
    """
    schema = (T.StructType().add("rows", T.ArrayType(texts.schema[0].dataType)).add("sizes", "binary").add("ids", "binary")
              .add("words", T.ArrayType(T.BinaryType())).add("counts", T.ArrayType(T.LongType())))
    chunks = stored(texts.mapInArrow(split_words, schema).withColumn("chunk", F.monotonically_increasing_id()), "word-chunks")
    words = (chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("id", "w"))
             .select("chunk", "id", F.col("w.words").alias("word"), F.col("w.counts").alias("n")))
    counted = words.groupBy("word").agg(F.sum("n").alias("n")).withColumn("rarity", -F.length(F.bin("n")))
    ranked = in_order(counted, ["rarity", "word"])
    classes = ranked.groupBy("rarity").agg(F.min("position"), F.count("*"), F.sum("n")).orderBy("rarity").collect()
    table = np.array([r[1:] for r in classes], np.int64).reshape(-1, 3)
    found = (words.join(ranked.select("word", "position"), "word")
             .groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("id", "position"))).alias("ranks")))
    coded = chunks.select("chunk", "rows", "sizes", "ids").join(found, "chunk", "left")
    return stored(coded.select("chunk", "rows", "sizes", "ids", F.col("ranks.position").alias("word_ranks")),
                  "ranked-words"), Vocabulary(*table.T)


def in_order(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` stored once, with position: how many rows come before in ``order``.

    Rows are sorted in ranges and numbered inside each; the sizes of the ranges
    before, one row a range, are added when the table is read.
    """
    numbered = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("number", F.monotonically_increasing_id()), "ordered-rows")
    ranges = numbered.groupBy(F.shiftright("number", 33).alias("range_no")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("range_no")) - F.col("rows") - F.shiftleft("range_no", 33)
    return (numbered.withColumn("range_no", F.shiftright("number", 33))
            .join(F.broadcast(ranges.select("range_no", before.alias("before"))), "range_no")  # one row a range
            .withColumn("position", F.col("number") + F.col("before")).drop("range_no", "before", "number"))


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """(number, rows, sizes of their texts in words, ranks of all words) of each chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            number, rows, sizes, packed, word_ranks = (values[i] for values in batch.columns)
            sizes = np.frombuffer(sizes.as_py(), np.int64)
            ranks = np.zeros(0, np.int64)
            if sizes.any():
                planes = np.frombuffer(pa.decompress(packed.as_py(), int(sizes.sum()) * 4, codec="zstd"), np.uint8)
                ids = np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()
                ranks = word_ranks.values.to_numpy()[ids]
            yield number.as_py(), rows.values, sizes, ranks


def masked_words(chunk: int, n: int, turn: int, rounds: int) -> np.ndarray:
    """Which of a chunk's ``n`` words a round masks: a random part that no other round masks."""
    return np.nonzero(np.random.default_rng(chunk).integers(rounds, size=n) == turn)[0]


def train(chunks: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> WindowNetwork:
    """The network trained on every document.

    In each round every partition starts from the same weights, masks its
    part of the words and learns to predict them; the new weights are averaged
    by the number of words masked.
    """
    context = chunks.sparkSession.sparkContext
    network = WindowNetwork(vocabulary)
    for turn in range(rounds):
        shared = context.broadcast((vocabulary, network.weights))

        def learn(batches, shared=shared, turn=turn, rate=0.1 / (1 + turn)):
            words, weights = shared.value
            local, seen = WindowNetwork(words, weights.copy()), 0
            for number, _, sizes, ranks in read_chunks(batches):
                masked = masked_words(number, len(ranks), turn, rounds)
                windows = words.windows(ranks, sizes)
                while len(masked):
                    step = min(_FIRST_STEP + seen // 64, _AT_ONCE)
                    some, masked = masked[:step], masked[step:]
                    local.learn(windows[some], ranks[some], rate)
                    seen += len(some)
            if seen:
                yield block_row(0, np.append(local.weights.astype(np.float64) * seen, seen))

        total = merged_blocks(chunks.mapInArrow(learn, "block int, data binary"), np.add, "network-weights", np.float64).first()
        if total is None:
            break
        summed = block_value(total.data, np.float64)
        network = WindowNetwork(vocabulary, summed[:-1] / summed[-1])
    return network


def with_pseudo_likelihood(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """n_words, log_likelihood and mean_log_likelihood of each whole text, beside the other columns of ``docs``.

    The log-likelihood is the sum, over all words, of the log-probability of the
    word given those around it, by a network trained on ``docs``. The
    probabilities of all distinct words of ``docs`` sum to one at every place.
    Null and empty texts have no words and get 0 for all three. Repeated rows
    are scored one by one; an empty table gives no rows. Columns of ``docs``
    with the names of the results are replaced.
    """
    added = ["n_words", "log_likelihood", "mean_log_likelihood"]
    kept = other_columns(docs, [text_col, *added])
    row = F.struct(F.lit(True).alias(added[0]), *map(column, kept))  # never without a field
    chunks, vocabulary = ranked_words(docs.select(row.alias("row"), column(text_col).cast("binary").alias("text")))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, train(chunks, vocabulary).weights))

    def score(batches):
        network = WindowNetwork(*shared.value)
        for _, rows, sizes, ranks in read_chunks(batches):
            windows, logs = network.vocabulary.windows(ranks, sizes), np.zeros(len(ranks))
            for i in range(0, len(ranks), _AT_ONCE):
                logs[i:i + _AT_ONCE] = network.log_probabilities(windows[i:i + _AT_ONCE], ranks[i:i + _AT_ONCE])
            total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), logs, len(sizes)).astype(float)  # no words: integers
            yield pa.RecordBatch.from_arrays([rows, *(pa.array(x) for x in (sizes, total, total / np.maximum(sizes, 1)))],
                                             names=["row", *added])

    schema = T.StructType().add("row", chunks.schema["rows"].dataType.elementType)
    for name, kind in zip(added, ["long", "double", "double"]):
        schema = schema.add(name, kind)
    return chunks.mapInArrow(score, schema).select(*(F.col("row").getField(c).alias(c) for c in kept), *added)
