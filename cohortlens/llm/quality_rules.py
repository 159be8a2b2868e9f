"""Text quality from many weak rules, weighed by how far they agree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import annotate, free_name

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines",
            "n_shouted_words", "n_letterless_words"]
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = tuple(c.encode() for c in ".!?:;…\"')]”’»。！？")
_LETTERLESS = bytes(range(33, 65)) + bytes(range(91, 97)) + bytes(range(123, 128))


def _repeated(ids: np.ndarray) -> int:
    """How many words lie in a window of three that occurs twice or more."""
    if len(ids) < 4:
        return 0
    _, pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)
    _, which, times = np.unique(pairs[:-1] * (ids.max() + 1) + ids[2:], return_inverse=True, return_counts=True)
    inside = np.zeros(len(ids), bool)
    for shift in range(3):
        inside[shift:len(ids) - 2 + shift] |= times[which] > 1
    return int(inside.sum())


def measure(data: bytes) -> tuple[int, ...]:
    """The MEASURES of one text in UTF-8. Words are split at ASCII white space, lines at line feeds."""
    words = data.split()
    distinct: dict[bytes, int] = {}
    ids = np.array([distinct.setdefault(w, len(distinct)) for w in words], np.int64)
    times = np.bincount(ids, minlength=len(distinct))
    shouted = np.fromiter(map(bytes.isupper, distinct), bool, len(distinct))
    letterless = np.fromiter((not w.translate(None, _LETTERLESS) for w in distinct), bool, len(distinct))
    code_points = sum(len(str(w, "utf-8")) * int(n) for w, n in zip(distinct, times))
    lines = [(line, text) for line in data.split(b"\n") if (text := line.rstrip())]
    return (len(words), code_points, len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len({line for line, _ in lines}), _repeated(ids), len(lines),
            sum(text.endswith(_SENTENCE_ENDS) for _, text in lines),
            int(times[shouted].sum()), int(times[letterless].sum()))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the MEASURES of each whole text, all 0 for null and empty ones.

    Columns of ``docs`` with these names are replaced.
    """
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = np.array([measure(t.as_py() or b"") for t in batch], np.int64).reshape(len(batch), len(MEASURES))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=MEASURES)

    return annotate(docs, text_col, ", ".join(f"{m} bigint" for m in MEASURES), measured)


@dataclass(frozen=True)
class Rule:
    """Votes on ``share`` of a text: good up to one bound, bad from another, no vote between or for small texts."""

    share: str
    good: float
    bad: float
    enough: str = "n_words >= 10"

    def vote(self) -> Column:
        share = F.expr(f"try_divide({self.share})")
        return (F.when(~F.expr(self.enough) | share.isNull(), 0)
                .when(share <= self.good, 1).when(share >= self.bad, -1).otherwise(0))


RULES = [
    Rule("n_symbols, n_words", 0.02, 0.1),
    Rule("n_repeat_words, n_words", 0.05, 0.2),
    Rule("n_dup_lines, n_lines", 0.05, 0.3, "n_lines >= 3"),
    Rule("n_lines - n_ended_lines, n_lines", 0.2, 0.5),
    Rule("n_shouted_words, n_words", 0.1, 0.3),
    Rule("n_letterless_words, n_words", 0.05, 0.2),
    Rule("abs(word_chars - 6 * n_words), n_words", 2.5, 4.0),
]


def votes() -> Column:
    """The votes of all rules on a measured text: one digit each, 0 bad, 1 none, 2 good."""
    return F.concat(*((rule.vote() + 1).cast("string") for rule in RULES))


@dataclass
class VoteModel:
    """How often each rule is right on good and on bad texts, and what share of the texts is good."""

    right: np.ndarray
    good_share: float

    def quality(self, cast: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of votes, -1, 0 or 1."""
        good, bad = self.right
        odds = np.where(cast > 0, np.log(good / (1 - bad)), np.where(cast < 0, np.log((1 - good) / bad), 0.0))
        return 1 / (1 + np.exp(np.clip(-np.log(self.good_share / (1 - self.good_share)) - odds.sum(1), -500, 500)))


def estimate(cast: np.ndarray, times: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over distinct rows of votes and how often each occurs.

    No text is labelled: a rule counts as right where it agrees with what all
    rules together make probable. At first every rule is taken to pass 95 % of the
    good texts and to see 30 % of the bad ones, as a bad text breaks only some rules.
    A vote never speaks for its opposite, so that good cannot swap with bad.
    """
    start = np.repeat([[0.95], [0.3]], cast.shape[1], 1)
    model = VoteModel(start, 0.8)
    for _ in range(rounds if times.sum() else 0):
        good = model.quality(cast) * times
        both = np.stack([good, times - good])
        agree = np.stack([both[0] @ (cast > 0), both[1] @ (cast < 0)])
        right = np.clip((agree + start) / (both @ (cast != 0) + 1), 0.001, 0.999)
        right[1] = np.maximum(right[1], 1 - right[0])
        share = float(np.clip(good.sum() / times.sum(), 0.01, 0.99))
        done = np.abs(right - model.right).max() < 1e-6
        model = VoteModel(right, share)
        if done:
            break
    return model


def with_verdict(measured: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """``measured`` with base_failed, quality (0 to 1) and kept for each row.

    Texts of fewer than ``min_words`` words, or with more than ``max_repeated`` of
    their words in repeated windows, fail at once. All others are kept if they are
    good more likely than not, as estimated from the votes on all rows that did not
    fail. The rows are read twice. Only the distinct rows of votes go through the
    driver, 3 to the power of the number of rules at most. Columns with the names
    of the results are replaced; an empty table gives an empty result.
    """
    cast = free_name(measured, "votes")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeated) * F.col("n_words"))
    judged = measured.withColumns({"base_failed": failed, cast: votes()})
    counted = judged.where(~failed).groupBy(cast).count().collect()
    table = np.array([[int(v) - 1 for v in r[0]] for r in counted], int).reshape(-1, len(RULES))
    model = estimate(table, np.array([r[1] for r in counted], float))
    every = np.stack(np.meshgrid(*[[-1, 0, 1]] * len(RULES), indexing="ij"), -1).reshape(-1, len(RULES))
    # a table of all possible votes, in the order of their digits read as a number of base 3
    quality = F.array(*map(F.lit, model.quality(every).tolist()))
    place = F.conv(F.col(cast), 3, 10).cast("int")
    return (judged.withColumn("quality", F.get(quality, place))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(cast))
