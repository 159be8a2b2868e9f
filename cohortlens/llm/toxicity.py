"""Toxic text by two Kneser-Ney language models, one for each class."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.samples import by_label
from cohortlens.llm.tables import annotate, column, stored

ORDER = 8
#: Part of a toxic text's words that are drawn from the toxic model; the rest is ordinary.
TOXIC_SHARE = 0.005
#: Labelled documents of each class that the models are fitted on.
DOCUMENTS_PER_CLASS = 1_000
#: Words whose evidence a Python worker remembers, before it starts anew.
REMEMBERED_WORDS = 150_000
_DISCOUNT = 0.75
_LETTERS = re.compile(r"[^\W\d_]+")


def grams_of(word: str) -> list[str]:
    """For each letter of a word and its end, the letter with up to ORDER - 1 symbols before it."""
    marked = f"^{word}$"
    return [marked[max(0, i - ORDER + 1):i + 1] for i in range(1, len(marked))]


class SharedBackoff:
    """Kneser-Ney probabilities of the shorter n-grams, from how many different symbols precede them."""

    def __init__(self, grams: Iterator[str]):
        self.continuations: Counter[str] = Counter()
        level = set(grams)
        self.symbols = len({g[-1] for g in level}) or 1
        while level:
            shorter = Counter(g[1:] for g in level if len(g) > 1)
            self.continuations.update(shorter)
            level = set(shorter)
        self.total: Counter[str] = Counter()
        self.followers: Counter[str] = Counter()
        for gram, n in self.continuations.items():
            self.total[gram[:-1]] += n
            self.followers[gram[:-1]] += 1
        self.known: dict[str, float] = {"": 1 / self.symbols}

    def probability(self, gram: str) -> float:
        if gram not in self.known:
            shorter, context = self.probability(gram[1:]), gram[:-1]
            total = self.total[context]
            self.known[gram] = shorter if not total else (
                max(self.continuations[gram] - _DISCOUNT, 0) + _DISCOUNT * self.followers[context] * shorter) / total
        return self.known[gram]


def log_ratios(counts: dict[str, tuple[int, int]]) -> tuple[dict[str, float], dict[str, float]]:
    """Log of toxic over ordinary probability for seen n-grams, and for unseen ones by their context.

    ``counts`` has the ordinary and toxic count of each n-gram. Both classes back
    off to the same shorter n-grams, so what neither has seen differs only by
    the weight that each gives to backing off.
    """
    shared = SharedBackoff(iter(counts))
    totals: dict[str, list[float]] = {}
    for gram, pair in counts.items():
        context = totals.setdefault(gram[:-1], [0, 0, 0, 0])
        for c in (0, 1):
            context[c] += pair[c]
            context[2 + c] += pair[c] > 0
    backoff = {h: tuple(_DISCOUNT * t[2 + c] / t[c] if t[c] else 1.0 for c in (0, 1)) for h, t in totals.items()}
    seen = {}
    for gram, pair in counts.items():
        total, weight, lower = totals[gram[:-1]], backoff[gram[:-1]], shared.probability(gram[1:])
        p = [(max(pair[c] - _DISCOUNT, 0) / total[c] if total[c] else 0) + weight[c] * lower for c in (0, 1)]
        seen[gram] = math.log(p[1] / p[0])
    return seen, {h: math.log(w[1] / w[0]) for h, w in backoff.items()}


class ToxicityModel:
    """Log ratios of the n-grams, and the calibration that turns evidence into a score."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        self.seen, self.unseen = log_ratios(counts)
        self.slope, self.offset = 1.0, 0.0

    def word_evidence(self, word: str) -> float:
        """Log-likelihood ratio of a word in toxic text, which mixes both models, and in ordinary text."""
        seen, unseen = self.seen, self.unseen
        ratio = sum(seen[g] if g in seen else unseen.get(g[:-1], 0.0) for g in grams_of(word))
        return math.log(1 - TOXIC_SHARE + TOXIC_SHARE * math.exp(min(ratio, 50.0)))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _stretched(evidence) + self.offset, -30, 30)))


def _stretched(evidence: np.ndarray) -> np.ndarray:
    """Evidence on a scale where both classes spread alike."""
    return np.log(np.maximum(evidence, 0) + 0.003)


def _gram_counts(sample: DataFrame, text_col: str, label_col: str) -> dict[str, tuple[int, int]]:
    """Ordinary and toxic counts of n-grams; a word counts once in each document."""
    def count(batches):
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update(set(_LETTERS.findall((text or "").lower())))
        grams: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        for own, words in zip(grams, counts):
            for word, n in words.items():
                for gram in grams_of(word):
                    own[gram] += n
        names = list(grams[0].keys() | grams[1].keys())
        yield pa.RecordBatch.from_pydict({"gram": pa.array(names, pa.string()),
                                          "ordinary": pa.array([grams[0][g] for g in names], pa.int64()),
                                          "toxic": pa.array([grams[1][g] for g in names], pa.int64())})

    parts = sample.select(text_col, F.col(label_col).cast("int")).mapInArrow(
        count, "gram string, ordinary bigint, toxic bigint")
    summed = parts.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    return {r.gram: (r.ordinary, r.toxic) for r in summed.toLocalIterator()}


def with_evidence(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with toxic_evidence and toxic_score (0 to 1) of each whole text.

    The evidence is the mean log-likelihood ratio a word. Null texts count as
    empty; texts without words have evidence 0. Columns of ``docs`` with these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for batch in texts:
            evidence = np.zeros(len(batch))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for i, text in enumerate(batch.to_pylist()):
                words = _LETTERS.findall(str(text or b"", "utf-8").lower())
                for word in set(words).difference(known):
                    known[word] = shared.value.word_evidence(word)
                if words:
                    evidence[i] = sum(map(known.__getitem__, words)) / len(words)
            yield pa.StructArray.from_arrays([pa.array(evidence), pa.array(shared.value.score(evidence))],
                                             names=["toxic_evidence", "toxic_score"])

    return annotate(docs, text_col, "toxic_evidence double, toxic_score double", score)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is toxic more likely than not."""
    rows = docs.select(F.struct(*map(column, docs.columns)).alias("row"), column(text_col).alias("text"))
    return with_evidence(rows, model).where("toxic_score < 0.5").select("row.*")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", documents_per_class: int = DOCUMENTS_PER_CLASS) -> ToxicityModel:
    """Both class models from documents labelled 0 or 1, and a calibrated score.

    ``labels`` has one label for an id; rows without an id, a label or a document
    are left out. About ``documents_per_class`` rows of each class are used. Four
    in five give the n-gram counts; on the others, logistic regression turns the
    evidence into the probability of label 1 among all labelled rows. Without
    rows of both classes every text scores the share of label 1, or 0 without
    any labels.
    """
    marked = labels.select(column(id_col).alias("id"), column(label_col).cast("int").alias("label"))
    chosen = by_label(marked.where("id is not null and label in (0, 1)"), "label", "id", documents_per_class)
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id"), "toxicity-sample")  # two classes of bounded samples
    held_out = F.pmod(F.xxhash64(F.lit("calibration"), "text"), F.lit(5)) == 0
    model = ToxicityModel(_gram_counts(sample.where(~held_out), "text", "label"))
    scored = with_evidence(sample.where(held_out), model).select("toxic_evidence", "label", "weight").collect()
    if len({r.label for r in scored}) < 2:
        share = sample.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0] or 0.0
        model.slope, model.offset = 0.0, math.log((share + 1e-9) / (1 - share + 1e-9))
        return model
    evidence, label, weight = (np.array(x, float) for x in zip(*scored))
    x = np.stack([_stretched(evidence), np.ones(len(evidence))], 1)
    beta = np.zeros(2)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.linalg.solve(hessian, x.T @ (weight * (label - p)) - 1e-3 * beta)
    model.slope, model.offset = map(float, beta)
    return model
