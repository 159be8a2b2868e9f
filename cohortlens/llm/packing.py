"""Packing tokenised documents into training sequences with a steady mixture of sources."""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.sharding import running_totals
from cohortlens.llm.tables import column, other_columns, stored

#: Distinct words whose ids a Python worker remembers, before it starts anew.
REMEMBERED_WORDS = 800_000
_ENCODED_AT_ONCE = 512
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Token ids of texts by a BPE tokenizer of lower-case words.

    For tokenizers whose tokens never reach across a blank or newline, nor from a
    letter or digit into punctuation, and whose last token of a word ends with
    the mark of word ends. Each distinct word is then encoded once and remembered,
    which gives the ids of the whole text and is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        mark = json.loads(tokenizer_json)["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(mark)]] = True
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        stems = {word: word.rstrip(_PUNCTUATION) for word in words}
        stems = {word: stem if stem[-1:].isalnum() else word for word, stem in stems.items()}
        new = {part for word, stem in stems.items() for part in (stem, word[len(stem):])}.difference(self.known)
        # The tokenizer composes letters first, and some then fall into a letter and a mark, which end apart.
        plain = [part for part in new if part.isalpha() and unicodedata.normalize("NFC", part).isalpha()]
        for i in range(0, len(plain), _ENCODED_AT_ONCE):
            some = plain[i:i + _ENCODED_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, self.dtype)
            ends = ((np.nonzero(self.ends_word[ids])[0] + 1) * ids.itemsize).tolist()
            if len(ends) == len(some):  # else a word has several ends, and all are encoded one by one below
                packed = ids.tobytes()
                self.known.update(zip(some, (packed[a:b] for a, b in zip([0, *ends], ends, strict=False))))
        for part in new.difference(self.known):
            self.known[part] = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, self.dtype).tobytes()
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]

    def encode(self, text: str, end_id: int) -> bytes:
        """The ids of a text and ``end_id``, packed in ``dtype``."""
        end = np.array([end_id], self.dtype).tobytes()
        lower = text.lower()
        # The names of special tokens are told apart by case, and the lower case of
        # capital sigma depends on its place in the word: such texts are encoded whole.
        if "\u03a3" in text or any(name in lower for name in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes() + end
        words = lower.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {"": b""}
                new = set(words)
            self._learn(new)
        return b"".join([*map(self.known.__getitem__, words), end])


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that a Python worker keeps from task to task.

    It runs in one thread: a task has one core, and more threads take more memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, text_col: str, source_col: str,
              kept: list[str]) -> DataFrame:
    """(row, row_no, source, ids, n) stored once: ids of the whole text and the end id."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(definition.value)
        for batch in texts:
            ids = [encoder.encode(text.as_py() or "", end_id) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([len(x) // encoder.dtype.itemsize for x in ids], pa.int64())],
                names=["ids", "n"])

    run = F.arrow_udf(encode, "ids binary, n bigint")
    return stored(docs.select(F.struct(*map(column, kept)).alias("row"), F.monotonically_increasing_id().alias("row_no"),
                              column(source_col).cast("string").alias("source"), run(column(text_col)).alias("t"))
                  .select("row", "row_no", "source", "t.*"), "tokens")


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096, quantum: int = 256,
         proportions: dict[str, float] | None = None, order_by: str = "doc_id", text_col: str = "text",
         source_col: str = "source") -> DataFrame:
    """Pieces of documents laid end to end in sequences of ``length`` tokens.

    Each source is a queue of tokens, its documents in the order of ``order_by``.
    Queues are served ``quantum`` tokens at a time, always the queue that is
    furthest behind its target share, so every sequence comes within a quantum a
    source of the target proportions, and what a source lacks in one sequence it
    gets in the next. A turn's place follows from its source's target alone, and
    running totals over ranges of turns carry it across partitions. A source's
    share is its proportion, or else its part of all tokens; when a queue is
    empty, the others go on in their proportions. Only the last sequence may be
    shorter than ``length``.

    Null texts count as empty and give one piece with the end id; rows without
    a source form a queue of their own. Returns the columns of ``docs`` without
    the text, and start (the document's tokens before the piece), length, ids
    (unsigned 32-bit, little-endian), doc_tokens, sequence_id and offset; input
    columns with these names are replaced. An empty table gives no rows.
    """
    added = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    rows = tokenized(docs, tokenizer_file, end_id, text_col, source_col, other_columns(docs, [text_col, *added]))
    width = 2 if len(Tokenizer.from_file(tokenizer_file).get_vocab()) <= 1 << 16 else 4
    keys = rows.select("source", column("row").getField(order_by).alias("key"), "row_no", "n")
    queued = stored(running_totals(keys, ["source", "key"], "n", "queue-ranges").drop("position"), "queues")
    total = queued.agg(F.sum("n")).first()[0] or 1
    sources = queued.groupBy("source").agg(F.min("start").alias("base"), (F.sum("n") / total).alias("share"))
    if proportions:
        given = F.create_map(*(F.lit(x) for pair in proportions.items() for x in pair))
        sources = sources.withColumn("share", F.coalesce(given[F.col("source")], "share"))
    sources = stored(sources.withColumnRenamed("source", "queue"), "sources")
    queued = (queued.join(sources, F.col("source").eqNullSafe(F.col("queue")))
              .withColumn("at", F.col("start") - F.col("base")))
    turn = F.explode(F.sequence(F.floor(F.col("at") / quantum), F.floor((F.col("at") + F.col("n") - 1) / quantum)))
    served = queued.select("source", "row_no", "at", "n", "share", turn.alias("turn"))
    begin = F.greatest("at", F.col("turn") * quantum)
    stop = F.least(F.col("at") + F.col("n"), (F.col("turn") + 1) * quantum)
    served = served.select("source", "row_no", (begin - F.col("at")).alias("piece_start"), (stop - begin).alias("piece_length"),
                           ((F.col("turn") + 0.5) / F.col("share")).alias("served"), begin.alias("queue_at"))
    laid = running_totals(stored(served, "turns"), ["served", "source", "queue_at"], "piece_length", "turn-ranges")
    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("piece_length") - 1) / length)
    cut = laid.select("row_no", "piece_start", "piece_length", "start", F.explode(F.sequence(first, last)).alias("sequence_id"))
    low = F.greatest("start", F.col("sequence_id") * length)
    high = F.least(F.col("start") + F.col("piece_length"), (F.col("sequence_id") + 1) * length)
    piece = F.struct((F.col("piece_start") + low - F.col("start")).alias("start"), (high - low).alias("length"),
                     "sequence_id", (low - F.col("sequence_id") * length).alias("offset"))
    places = stored(cut.groupBy("row_no").agg(F.array_sort(F.collect_list(piece)).alias("pieces")), "places")

    def slices(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for packed, pieces in batches:
            rows = []
            for ids, own in zip(packed, pieces.to_pylist()):
                wide = np.frombuffer(ids.as_py(), f"<u{width}").astype("<u4")
                rows.append([wide[p["start"]:p["start"] + p["length"]].tobytes() for p in own])
            yield pa.array(rows, pa.list_(pa.binary()))

    slice_ids = F.arrow_udf(slices, "array<binary>")
    whole = rows.join(places, "row_no").select("row", "n", "pieces", slice_ids("ids", "pieces").alias("parts"))
    return (whole.select("row", "n", F.explode(F.arrays_zip("pieces", "parts")).alias("p"))
            .select("row.*", F.col("p.pieces.start").alias("start"), F.col("p.pieces.length").alias("length"),
                    F.col("p.parts").alias("ids"), F.col("n").alias("doc_tokens"),
                    F.col("p.pieces.sequence_id").alias("sequence_id"), F.col("p.pieces.offset").alias("offset")))
