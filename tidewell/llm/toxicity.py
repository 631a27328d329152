"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too, so treating it as clean would teach the wrong lesson.
The risk of calling clean text toxic is therefore estimated as the risk on unlabelled text less
the share that toxic text adds to it, and never taken below zero (non-negative
positive-unlabelled learning). The share of toxic text is a parameter or comes from the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import drawn, held_out, labelled_sample, read_table

WORD = re.compile(r"[^\W\d_]+")
STEM = 5
BUCKETS = 1 << 20
MAX_CACHED = 500_000


def features(text: str | None) -> set[int]:
    """Hashed words and word beginnings of a text, lower-cased."""
    found = set(WORD.findall((text or "").lower()))
    return {crc32(w.encode()) % BUCKETS for w in found | {w[:STEM] + "-" for w in found if len(w) > STEM}}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; features without one say nothing."""

    weights: dict[int, float]
    bias: float

    def word_weight(self, word: str) -> tuple[tuple[int, float], ...]:
        return tuple((f, self.weights[f]) for f in features(word) if f in self.weights)


def learn_toxicity(toxic: list[list[int]], unlabelled: list[list[int]], prior: float,
                   min_texts: int = 5, steps: int = 300) -> ToxicityModel:
    """Minimise the non-negative risk by gradient steps over all rows.

    Only features of at least ``min_texts`` toxic texts, and relatively more frequent there than
    in unlabelled text, get a weight, so long clean texts do not add up to a toxic one.
    """
    seen, among = (np.zeros(BUCKETS), np.zeros(BUCKETS))
    for counts, rows in ((seen, toxic), (among, unlabelled)):
        for row in rows:
            counts[row] += 1
    telling = (seen >= min_texts) & (seen / max(1, len(toxic)) > 3 * among / max(1, len(unlabelled)))
    names = np.flatnonzero(telling)
    if not len(names) or not unlabelled:
        return ToxicityModel({}, -2.0)
    column = np.full(BUCKETS, -1)
    column[names] = np.arange(len(names))
    rows = [column[np.array(r, dtype=int)] for r in toxic + unlabelled]
    rows = [r[r >= 0] for r in rows]
    at, of = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    p, u = len(toxic), len(unlabelled)
    weights, bias = np.zeros(len(names)), -1.0
    moment, scale = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        f = np.bincount(at, weights[of], minlength=p + u) + bias
        s = 1 / (1 + np.exp(-np.clip(f, -50, 50)))
        loss = np.logaddexp(0, f)  # of calling the text clean's opposite: log(1 + e^f)
        clean_risk = loss[p:].mean() - prior * loss[:p].mean()
        pull = np.zeros(p + u)
        if clean_risk >= 0:
            pull[:p] = prior * (s[:p] - 1) / p - prior * s[:p] / p
            pull[p:] = s[p:] / u
        else:  # the estimate has gone below zero: step back from fitting the unlabelled rows
            pull[:p], pull[p:] = prior * s[:p] / p, -s[p:] / u
        slope = np.append(np.bincount(of, pull[at], minlength=len(names)) + 1e-4 * weights, pull.sum())
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        move = 0.1 * moment / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = np.maximum(weights - move[:-1], 0), bias - move[-1]
    return ToxicityModel({int(n): float(w) for n, w in zip(names, weights) if w > 0}, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None,
                 max_toxic: int = 4_000, max_unlabelled: int = 8_000) -> ToxicityModel:
    """Learn from samples of confirmed toxic texts and of all other texts that aren't held out.

    ``prior``: the share of toxic texts; by default that of the labels the model may learn from.
    Both samples are bounded by their parameter, so they fit one machine at any table size.
    """
    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "toxic": b["toxic"], "f": [sorted(features(t)) for t in b["text"]]})

    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = prior if prior is not None else usable.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = labelled_sample(labels.where("toxic = 1"), "toxic", max_toxic)
    others = docs.where(~held_out(F.col("doc_id"))).select("doc_id")
    unlabelled = others.where(drawn(F.xxhash64("doc_id", F.lit(1)), max_unlabelled, others.count()))
    chosen = F.broadcast(toxic.unionByName(unlabelled.withColumn("toxic", F.lit(0))))  # bounded by the parameters
    rows = sorted(docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")
                  .mapInPandas(featured, "doc_id long, toxic int, f array<int>").collect())
    return learn_toxicity([r.f for r in rows if r.toxic], [r.f for r in rows if not r.toxic], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row; null and empty texts are scored as empty."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple] = {}
        for b in batches:
            raw = []
            for text in b["text"]:
                hits: dict[int, float] = {}
                for word in set(WORD.findall((text or "").lower())):
                    weight = known.get(word)
                    if weight is None:
                        weight = known[word] = model.word_weight(word)
                    if weight:
                        hits.update(weight)
                raw.append(sum(hits.values()) + model.bias)
            if len(known) > MAX_CACHED:
                known.clear()
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": 1 / (1 + np.exp(-np.clip(raw, -50, 50)))})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
