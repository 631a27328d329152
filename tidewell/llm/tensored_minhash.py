"""Near-copy groups by MinHash with tensored bands.

Plain banding needs ``tables * rows`` minhashes to fill its tables. Here each document has only
``COLLECTIONS`` short bands, and every pair of them keys one table: 54 minhashes in 18 bands fill 153
tables, which would take 918 otherwise. Two documents meet as soon as they agree on any two
bands. What meets is only a candidate; links are confirmed on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import Steps, read_table, stored
from tidewell.llm.ngram_join import beside_first, distinct_sets, near_groups, set_keys, with_groups
from tidewell.llm.shingles import mix

#: Short bands of a document, and minhashes in each. Two documents with a similarity of 0.8 agree on a
#: band with a chance of 0.8 ** 3 and miss each other in all tables with one of 1 in 20,000; with a
#: similarity of 0.9, 1 in 40 million.
COLLECTIONS, ROWS = 18, 3
#: Shingles hashed at a time.
BLOCK = 20_000
_SEEDS = np.random.default_rng(17).integers(1, 2**63, COLLECTIONS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PAIRS = np.array(list(combinations(range(COLLECTIONS), 2)))


def bands(shingles: np.ndarray) -> np.ndarray:
    """The COLLECTIONS short bands of a set, each the hash of its minhashes.

    Shingles are evenly spread hashes already, so multiplying by an odd number reorders them at random.
    """
    least = np.full(COLLECTIONS * ROWS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        least = np.minimum(least, (shingles[at:at + BLOCK, None] * _SEEDS).min(axis=0))
    joined = np.zeros(COLLECTIONS, np.uint64)
    for column in least.reshape(COLLECTIONS, ROWS).T:
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + column)
    return joined


def table_keys(short: np.ndarray) -> np.ndarray:
    """One key for each pair of bands; keys of different pairs never meet but by chance."""
    first, second = short[_PAIRS[:, 0]], short[_PAIRS[:, 1]]
    return mix(mix(first + np.arange(len(_PAIRS), dtype=np.uint64)) + second)


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents link when 100 * shared shingles of ``size`` words >= ``percent`` * all their
    shingles; fewer words make one shingle. ``component_id`` is the smallest doc_id reachable by
    links, and that document is the one ``kept``. Null and empty texts and those without words
    have no shingles, link with nothing and are kept. Documents with equal sets are one document
    throughout, so a text copied any number of times costs no more than its rows. Every row needs
    a doc_id of its own.
    """
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.iloc[at:at + 1000]
                yield pd.DataFrame({"id": part["id"], "parts": [
                    table_keys(short.view(np.uint64)).view(np.int64) for short in part["sketch"]]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    with Steps() as step:
        every = step(set_keys(docs, size, lambda s: (bands(s).view(np.int64),), {"sketch": "array<long>"}), "set-keys")
        texts = step(distinct_sets(every), "distinct-sets")
        tables = texts.select("id", "sketch").mapInPandas(keyed, f"id {id_type}, parts array<long>").select(
            "id", F.explode("parts").alias("part"))
        # Documents near each other meet in many tables; to compare them once is enough.
        meeting = step(beside_first(tables).groupBy("first", "id").agg(F.min("part").alias("part")), "meeting-documents")
        groups = near_groups(meeting, texts, docs, size, percent)
        return stored(with_groups(every, texts, groups).withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))), "near-copies")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles are at least four fifths the same, and the one to keep."""
    return group_near_copies(read_table(spark, data_dir, "documents"), size=2, percent=80)
