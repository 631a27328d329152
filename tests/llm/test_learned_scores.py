"""Learned scores on held-out labels and on made-up sets, and very long texts in every operator."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.llm import (
    decontamination, licence_scan, ngram_join, pieces, quality_ranking, quality_rules, repeated_text, tensored_minhash,
    token_counts, toxicity,
)
from tidewell.llm.common import read_table


def test_texts_that_differ_only_in_wording_are_ranked():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(100, 300)]  # of equal length, so that no other measure tells them apart
    texts = [" ".join(draw.choices(words[:120], k=80)) for _ in range(200)] + [
        " ".join(draw.choices(words[80:], k=80)) for _ in range(200)]
    good, learned = np.repeat([1, 0], 200), np.arange(400) % 2 == 0
    describer = quality_ranking.Describer()
    vectors = np.array([describer.vector(t) for t in texts])
    ranking = quality_ranking.learn_ranking(vectors[learned], good[learned])
    right = (ranking.scores(vectors[~learned]) >= quality_ranking.CUT) == good[~learned]
    assert right.mean() > 0.95


def test_all_pairs_of_documents_shape_the_ranking():
    draw = np.random.default_rng(8)
    good = np.repeat([1, 0], [300, 60])
    vectors = (draw.random((360, 5)) + 0.2 * good[:, None] * draw.random(5)).astype(np.float32)
    ranking = quality_ranking.learn_ranking(vectors, good)
    ahead = (vectors[good == 1][:, None] - vectors[good == 0][None]).reshape(-1, 5)
    slope = -(ahead / (1 + np.exp(ahead @ ranking.weights))[:, None]).mean(axis=0) + 1e-4 * ranking.weights
    assert np.abs(slope).max() < 1e-3  # no other weights explain the pairs better
    assert (vectors @ ranking.weights < ranking.threshold).sum() == 60


def test_every_labelled_document_is_learned_from(spark):
    draw = random.Random(9)
    rows = [(k, " ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=30)), int(draw.random() < 0.7)) for k in range(15_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_ranking.score_quality(table, quality_ranking.fit_ranking(table, table.select("doc_id", "quality")))
    learned = scored.join(table, "doc_id").where("not held_out").agg(
        F.expr("count_if(predicted = 0) AS rejected"), F.expr("count_if(quality = 0) AS bad")).first()
    assert learned.rejected == learned.bad


def test_texts_are_read_once_for_learning_and_scoring(spark, tmp_path):
    texts = ["plain words in a row", "### $$$ ###", None, ""]  # made up for the test; ids 5 and 6 come twice
    docs = spark.createDataFrame([(k, texts[k % 4]) for k in [*range(40), 5, 6]] + [(None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 40, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    ranked = quality_ranking.rank_documents(spark, str(tmp_path))
    assert "text#" not in ranked._jdf.queryExecution().executedPlan().toString()
    rows = [sorted(((r.doc_id or -1, r.held_out, round(r.score, 4), r.predicted) for r in found.collect()), key=str) for found in (
        ranked, quality_ranking.score_quality(docs, quality_ranking.fit_ranking(docs, labels)))]
    assert rows[0] == rows[1] and len(rows[0]) == 43


def test_toxic_texts_are_found_and_clean_ones_left_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")  # smaller tables hold too few toxic texts to learn from
    scored = toxicity.score_document_toxicity(spark, folder).where("held_out")
    labels = read_table(spark, folder, "labels").where("toxic IS NOT NULL")
    called = {r.toxic: r.called for r in scored.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("called")).collect()}
    assert called[1] > 0.9
    assert called[0] < 0.05


@pytest.fixture(scope="module")
def long_texts(spark):
    """Two near copies of 200,000 words and one long word, made up for the test."""
    draw = random.Random(6)
    words = [f"{draw.randrange(10**6)}." for _ in range(200_000)]
    changed = ["new", *words[1:]]
    return spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "x" * 1_000_000)], "doc_id long, text string")


def test_very_long_texts_are_joined_and_cleaned(spark, long_texts):
    for grouped in (ngram_join.join_documents(long_texts, 5, 80), tensored_minhash.group_near_copies(long_texts, 2, 80)):
        assert {r.doc_id: r.component_id for r in grouped.collect()} == {1: 1, 2: 1, 3: 3}
    left = {r.doc_id: len(r.kept) for r in repeated_text.without_repeats(long_texts).collect()}
    assert left[1] < 10 and left[2] < 10 and left[3] == 0
    item = long_texts.where("doc_id = 1").select(
        F.lit(7).alias("item_id"), F.array_join(F.slice(F.split("text", " "), 100_000, 60), " ").alias("text"))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(long_texts, item).collect()} == {(1, 7), (2, 7)}


def test_very_long_texts_are_measured(spark, long_texts):
    assert {r.doc_id: r.n_words for r in quality_rules.with_statistics(long_texts).collect()} == {1: 200_000, 2: 200_000, 3: 1}
    known = spark.createDataFrame([("L", "x" * 1_000_000)], "licence string, text string")
    assert [r.doc_id for r in licence_scan.scan_licences(long_texts, known).collect()] == [3]
    describer = quality_ranking.Describer()
    assert all(np.isfinite(describer.vector(r.text)).all() for r in long_texts.collect())


def test_very_long_texts_are_encoded(long_texts):
    folder = os.environ["TOKENIZER_DIR"]
    text = long_texts.where("doc_id = 1").first().text[:300_000]
    counter = token_counts.TokenCounter(os.path.join(folder, "byte_bpe_50k.json"))
    assert counter.count(text) == counter.library_counts([text])[0]
    coder = pieces.PieceCoder(os.path.join(folder, "piece_bpe_32k.model"))
    assert coder.decode(coder.encode(text)) == text
