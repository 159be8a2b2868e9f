"""Language identification with a string kernel and ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.samples import by_label
from cohortlens.llm.tables import annotate, column

#: The kernel compares which n-grams of 1 to LONGEST_GRAM characters two passages hold.
LONGEST_GRAM = 4
_FEATURES = 1 << 14
#: Characters of a passage; a text is scored passage by passage, to its end.
PASSAGE = 2048
_PASSAGES_AT_ONCE = 256
DOCUMENTS_PER_LANGUAGE = 400
LANDMARKS = 384
_RIDGE = 1e-2
#: How sharply differences between languages turn into a score.
_SHARPNESS = 10.0


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-case text; all but letters count as blanks (0)."""
    lower = text.lower()
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not lower.isalpha():
        others = {ord(c) for c in set(lower) if not c.isalpha()}
        codes = np.where(np.isin(codes, np.fromiter(others, np.uint64, len(others))), 0, codes).astype(np.uint64)
    return codes


def presence(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text numbers, n-gram presence) of the passages with letters, a bounded number at a time."""
    passages = [(i, codes[at:at + PASSAGE]) for i, codes in enumerate(map(_letters, texts))
                for at in range(0, len(codes), PASSAGE)]
    passages = [(i, codes) for i, codes in passages if codes.any()]
    for first in range(0, len(passages), _PASSAGES_AT_ONCE):
        group = passages[first:first + _PASSAGES_AT_ONCE]
        blank = np.zeros(LONGEST_GRAM - 1, np.uint64)  # no n-gram reaches into the next passage
        row = np.repeat(np.arange(len(group)), [len(codes) + len(blank) for _, codes in group])
        symbols = np.concatenate([part for _, codes in group for part in (codes, blank)])
        grams, found = np.zeros(len(symbols), np.uint64), np.zeros((len(group), _FEATURES), np.float32)
        for n in range(LONGEST_GRAM):
            shifted = np.concatenate([np.zeros(n, np.uint64), symbols[:len(symbols) - n]])
            grams = (grams ^ (shifted + np.uint64(n))) * np.uint64(0x9E3779B97F4A7C15)
            found[row, (grams >> np.uint64(50)).astype(np.int64)] = 1
        yield np.array([i for i, _ in group]), found


@dataclass
class LanguageModel:
    """Languages and, for each n-gram feature, its weight in each language's decision."""

    languages: list[str]
    weights: np.ndarray

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 without letters."""
        totals, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owner, found in presence([t or "" for t in texts]):
            size = found.sum(1)
            np.add.at(totals, owner, found @ self.weights * np.sqrt(size)[:, None])
            np.add.at(sizes, owner, size)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        likely = np.exp(_SHARPNESS * totals / np.maximum(sizes, 1)[:, None])
        likely /= likely.sum(1, keepdims=True)
        best = likely.argmax(1)
        return ([self.languages[b] if n else "und" for b, n in zip(best, sizes)],
                np.where(sizes > 0, likely.max(1), 0.0))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """One-versus-rest kernel ridge regression on about so many documents of each language.

    One passage, chosen by hash, stands for each document. The kernel of two
    passages is the number of n-grams in both over the root of the product of
    their sizes; a Nyström map on random landmarks approximates it. As the kernel
    is linear in presence, the landmarks and the regression fold into one matrix.
    Documents are chosen by ``id_col``, so repeated texts count like any others.
    Rows without a language are left out; without any, every text is ``und``.
    """
    rows = labelled.select(column(id_col).alias("id"), column(text_col).alias("text"),
                           column(lang_col).cast("string").alias("lang"))

    def one_passage(batches):
        for batch in batches:
            languages, bits = [], []
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = [row for _, group in presence([text or ""]) for row in np.packbits(group > 0, axis=1)]
                if found:
                    languages.append(lang)
                    bits.append(found[int(found[0].astype(int).sum()) % len(found)].tobytes())
            yield pa.RecordBatch.from_pydict({"lang": pa.array(languages, pa.string()), "bits": pa.array(bits, pa.binary())})

    sample = (by_label(rows, "lang", "id", documents_per_language).select("text", "lang")
              .mapInArrow(one_passage, "lang string, bits binary").orderBy("lang", "bits").collect())
    languages = sorted({r.lang for r in sample})
    if not sample:
        return LanguageModel([], np.zeros((_FEATURES, 0), np.float32))
    x = np.unpackbits(np.frombuffer(b"".join(r.bits for r in sample), np.uint8).reshape(len(sample), -1), axis=1)
    x = x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    target = np.array([[r.lang == c for c in languages] for r in sample], float)
    landmarks = x[np.random.default_rng(0).permutation(len(x))[:LANDMARKS]]
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    kept = values > 1e-6 * values[-1]
    to_nystrom = landmarks.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    z = x @ to_nystrom
    weighted = z * (target @ (1 / target.sum(0)))[:, None]  # each language counts as much as any other
    solved = np.linalg.solve(weighted.T @ z + _RIDGE * np.eye(z.shape[1]), weighted.T @ target)
    return LanguageModel(languages, (to_nystrom @ solved).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and lang_score of each whole text; columns with these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            languages, scores = shared.value.decide([str(t, "utf-8") if t else "" for t in batch.to_pylist()])
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)],
                                             names=["lang_pred", "lang_score"])

    return annotate(docs, text_col, "lang_pred string, lang_score double", predict)
