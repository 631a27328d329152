"""Quality scores learned from preferences between documents (Bradley-Terry).

Every pair of a good and a bad document says that the first should score higher. The chance of
that preference is the logistic function of the difference between their scores, which are linear
in a few measures of the whole text and in its hashed words and word pairs. A quantile of the
learned scores becomes the threshold.

All labelled documents take part, and all their pairs. How often a document loses depends only on
its score and on how the scores of the other kind are spread, so pairs are never formed: one pass
over the documents counts their scores, the next one adds up the slope.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import Steps, held_out, read_table, stored

SYMBOLS = "#*$%&|<>!"
#: The score at the learned threshold.
CUT = 0.3
#: Words, and pairs of neighbouring words, are hashed into so many columns each.
BUCKETS = 1 << 8
#: Length of the vector of words, and of pairs: less than the measures can reach, so they lead.
WORDING = 0.5
#: Distinct words whose hashes a task remembers.
MAX_CACHED = 500_000
#: Cells in which scores are counted, and their range in lengths of the weights; no vector is longer.
CELLS, REACH = 2_000, 4.0

#: A sum over documents, given their vectors and whether they are good.
Part = Callable[[np.ndarray, np.ndarray], np.ndarray]


def describe(text: str | None) -> list[float]:
    """Measures of a text, each at most 1 or nearly so: symbols, capitals, repetition, word forms."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    lines = [line for line in text.split("\n") if line.strip()]
    triples = max(1, n - 2)
    return [
        min(1.0, sum(map(text.count, SYMBOLS)) / n),
        sum(map(str.isupper, words)) / n,
        1 - len(set(zip(words, words[1:], words[2:]))) / triples if n > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
        min(2.0, len(text) / n / 10),
        min(1.0, n / 20),
    ]


class Describer:
    """Vectors of texts: their measures, then their words and word pairs, whatever the length."""

    width = len(describe(None)) + 2 * BUCKETS

    def __init__(self) -> None:
        self._hashes: dict[str, int] = {}

    def _hash(self, word: str) -> int:
        found = self._hashes.get(word)
        if found is None:
            if len(self._hashes) >= MAX_CACHED:
                self._hashes.clear()
            found = self._hashes[word] = crc32(word.encode())
        return found

    def vector(self, text: str | None) -> np.ndarray:
        ids = np.array([self._hash(w) for w in (text or "").lower().split()], dtype=np.int64)
        pairs = (ids[:-1] * 31 + ids[1:]) % 1_000_003
        parts = [np.array(describe(text))]
        for found in (ids, pairs):
            counts = np.bincount(found % BUCKETS, minlength=BUCKETS)
            parts.append(WORDING * counts / max(1.0, np.sqrt(counts @ counts)))
        return np.concatenate(parts).astype(np.float32)


@dataclass(frozen=True)
class Ranking:
    """Linear scores; ``threshold`` is the score below which documents are rejected."""

    weights: np.ndarray
    threshold: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, equal to CUT at the threshold."""
        raw = measures @ self.weights - self.threshold + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def _count_scores(weights: np.ndarray, low: float, high: float) -> Part:
    """Bad and good documents by score, in cells from ``low`` to ``high``; the outer cells take what lies beyond."""
    weights = weights.astype(np.float32)

    def counted(vectors: np.ndarray, good: np.ndarray) -> np.ndarray:
        cell = np.clip((vectors @ weights - low) * (CELLS / (high - low)), 0, CELLS - 1).astype(int)
        return np.bincount(cell + CELLS * good, minlength=2 * CELLS).reshape(2, CELLS)

    return counted


def _loss(total: Callable[[Part], np.ndarray], weights: np.ndarray, pull: float) -> tuple[float, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a bad document, and its slope."""
    reach = REACH * max(1.0, float(np.linalg.norm(weights)))
    bad, good = total(_count_scores(weights, -reach, reach))
    middles = (np.arange(CELLS) + 0.5) * (2 * reach / CELLS) - reach
    ahead = np.clip(middles[:, None] - middles[None, good > 0], -50, 50)
    loses = 1 / (1 + np.exp(-ahead)) @ (good[good > 0] / good.sum())  # a good one, to a bad one with this score
    behind = np.clip(middles[None, bad > 0] - middles[:, None], -50, 50)
    lost = 1 / (1 + np.exp(-behind)) @ (bad[bad > 0] / bad.sum())  # by a good one with this score
    loss = bad[bad > 0] @ np.logaddexp(0, ahead[bad > 0]) @ good[good > 0] / bad.sum() / good.sum()
    push, single = np.stack([loses / bad.sum(), -lost / good.sum()]), weights.astype(np.float32)

    def slope(vectors: np.ndarray, good: np.ndarray) -> np.ndarray:
        scores = vectors @ single
        return np.where(good == 1, np.interp(scores, middles, push[1]), np.interp(scores, middles, push[0])) @ vectors

    # A small pull to zero keeps the weights finite where all pairs can be told apart.
    return loss + pull / 2 * weights @ weights, total(slope) + pull * weights


def _towards(slope: np.ndarray, moves: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The next move down the slope, its curvature taken from the last moves (L-BFGS)."""
    if not moves:
        return -4.0 * slope
    move, shares = -slope, []
    for went, bent in reversed(moves):
        shares.append((went @ move) / (went @ bent))
        move = move - shares[-1] * bent
    went, bent = moves[-1]
    move = move * ((went @ bent) / (bent @ bent))
    for (went, bent), share in zip(moves, reversed(shares)):
        move = move + (share - (bent @ move) / (went @ bent)) * went
    return move


def _threshold(total: Callable[[Part], np.ndarray], weights: np.ndarray, rejected: int) -> float:
    """A value with ``rejected`` scores below it, halfway to the next one; equal scores all pass."""
    high = REACH * max(1.0, float(np.linalg.norm(weights)))
    low = -high
    for _ in range(3):
        below = total(_count_scores(weights, low, high)).sum(axis=0).cumsum()
        width = (high - low) / CELLS
        apart = np.flatnonzero(below == rejected)
        if len(apart):
            return low + (apart[0] + apart[-1] + 2) / 2 * width
        low += int(np.searchsorted(below, rejected)) * width
        high = low + width
    return low


def learn_from(total: Callable[[Part], np.ndarray], width: int, steps: int = 12, pull: float = 1e-4) -> Ranking:
    """Fit the weights to all pairs of a good and a bad document; as many fall below the threshold as are bad.

    ``total`` adds up a function of vectors and labels over all documents, however many hold them.
    Without both kinds there is no preference: all weights stay 0 and every text passes.
    """
    weights = np.zeros(width)
    bad, _ = kinds = total(_count_scores(weights, -1, 1)).sum(axis=1)
    if not kinds.all():
        return Ranking(weights.astype(np.float32), -1.0)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    loss, slope = _loss(total, weights, pull)
    for _ in range(steps):
        move = _towards(slope, moves)
        new_loss, new_slope = _loss(total, weights + move, pull)
        while new_loss > loss + 1e-4 and np.abs(move).max() > 1e-4:  # too far
            move = move / 4
            new_loss, new_slope = _loss(total, weights + move, pull)
        if move @ (new_slope - slope) > 1e-9:
            moves.append((move, new_slope - slope))
        weights, loss, slope = weights + move, new_loss, new_slope
        if np.abs(slope).max() < 1e-4:
            break
    return Ranking(weights.astype(np.float32), _threshold(total, weights, int(bad)))


def learn_ranking(vectors: np.ndarray, good: np.ndarray) -> Ranking:
    """``learn_from`` for documents that fit in memory."""
    return learn_from(lambda part: part(vectors, good), vectors.shape[1])


def describe_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, vector) of every row of ``docs`` (doc_id, text); without texts, ``docs`` are described already."""
    if "text" not in docs.columns:
        return docs

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        describer = Describer()
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.iloc[at:at + 1000]
                yield pd.DataFrame({"doc_id": part["doc_id"], "vector": [describer.vector(t).tobytes() for t in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(described, "doc_id long, vector binary")


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float32).reshape(-1, Describer.width)


def fit_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from every document with a ``quality`` label that isn't held out.

    ``docs`` have their texts, or the vectors that ``describe_texts`` makes of them. Each pass over
    the vectors gives the driver one small sum a task.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    vectors = describe_texts(docs.where(~held_out(F.col("doc_id"))))
    with Steps() as step:
        # Vectors are joined, not texts: they are no larger, and all of one length.
        learned = step(vectors.join(usable, "doc_id").select("vector", F.col("quality").cast("int").alias("good")), "described-texts")

        def total(part: Part) -> np.ndarray:
            nothing = part(np.empty((0, Describer.width), np.float32), np.empty(0, int)).astype(float)

            def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                found = nothing.copy()
                for b in batches:
                    found += part(_rows(b["vector"]), b["good"].to_numpy())
                yield pd.DataFrame({"total": [found.tobytes()]})

            sums = learned.mapInPandas(summed, "total binary").collect()
            return sum((np.frombuffer(r.total).reshape(nothing.shape) for r in sums), nothing)

        return learn_from(total, Describer.width)


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row; null and empty texts are scored as empty.

    ``docs`` are like those of ``fit_ranking``.
    """
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": ranking.scores(_rows(b["vector"]))})

    return describe_texts(docs).mapInPandas(scored, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that aren't held out."""
    # Describing a text costs far more than storing its vector, so learning and scoring share them.
    vectors = stored(describe_texts(read_table(spark, data_dir, "documents")), "text-vectors")
    return score_quality(vectors, fit_ranking(vectors, read_table(spark, data_dir, "labels")))
