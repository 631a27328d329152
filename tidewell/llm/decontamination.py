"""Benchmark decontamination: documents that hold a passage nearly equal to a benchmark item.

Windows as long as an item get a SimHash of their words. Fingerprints within the radius agree on
one of their blocks up to one bit, so an index by block finds all of them. What it finds is
compared exactly, by weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import Steps, bind, read_table, stored, words

SHINGLE = 5
#: Bits in which fingerprints may differ; below twice the number of blocks.
RADIUS = 15
#: First bit and width of each block of the 64-bit fingerprint.
BLOCKS = [(first, 8) for first in range(0, 64, 8)]


def item_words(text: Column) -> Column:
    return words(F.lower(text))


def shingle_hashes(own: Column, step: int = 1) -> Column:
    """One hash for SHINGLE consecutive words, from every ``step``-th word; none for fewer words."""
    return F.when(F.size(own) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(own) - SHINGLE, F.lit(0)), F.lit(step)),
        lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(SHINGLE)]),
    )).otherwise(F.array().cast("array<bigint>"))


def simhash(own: Column) -> Column:
    """64 bits, each the majority of that bit among the hashes of the words."""
    return bind(F.transform(own, lambda w: F.xxhash64(w)), _majority)


def _majority(hashes: Column) -> Column:
    def bit(b: Column) -> Column:
        return F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int")) * 2 > F.size(hashes)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"),
                       lambda f, b: F.when(bit(b), f.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), b))).otherwise(f))


def _block_keys(fingerprint: Column, nearby: bool) -> Column:
    """(block, value) of a fingerprint; with ``nearby`` also the values one bit away."""
    keys = []
    for n, (first, width) in enumerate(BLOCKS):
        value = F.shiftrightunsigned(fingerprint, first).bitwiseAND((1 << width) - 1)
        for flip in [0] + [1 << k for k in range(width)] * nearby:
            keys.append(F.struct(F.lit(n).alias("block"), value.bitwiseXOR(flip).alias("value")))
    return F.array(*keys)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, n_words, similarity): the most similar window for each item found.

    A window has as many words as the item, or all words of a shorter text. Only windows that begin
    with a shingle of some item are tried: any other can be moved to one without losing a common
    shingle. Common shingles weigh 1 / the number of items that hold them, so phrases that items
    share count less. Items and texts under five words, null and empty ones match nothing. Rows
    that share a doc_id are taken for copies; give rows without an id, or with one that may stand
    twice, a key of their own first.
    """
    items = benchmark.select("item_id", item_words(F.col("text")).alias("own")).select(
        "item_id", F.size("own").alias("n"), simhash(F.col("own")).alias("item_print"),
        F.array_distinct(shingle_hashes(F.col("own"))).alias("s"))
    with Steps() as step:
        held = step(items.where("size(s) > 0"), "benchmark-items")
        shingles = held.select("item_id", "n", F.explode("s").alias("shingle"))
        weights = shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
        weighted = held.select("item_id", "n", "item_print").join(
            shingles.join(weights, "shingle").groupBy("item_id").agg(F.collect_list(F.struct("shingle", "weight")).alias("s")), "item_id")
        # A window this similar has under a quarter of foreign shingles, so looking at every fourth
        # place finds each text that holds one; short items need every place.
        fewest = held.agg(F.min(F.size("s"))).first()[0] or 0
        suspect = (
            docs.select("doc_id", F.explode(bind(item_words(F.col("text")), lambda own: shingle_hashes(
                own, 4 if fewest >= 8 and similarity >= 0.7 else 1))).alias("shingle"))
            .join(shingles.select("shingle").distinct(), "shingle", "left_semi").select("doc_id").distinct()
        )
        hit = step(docs.select("doc_id", "text").join(suspect, "doc_id", "left_semi").select(
            "doc_id", item_words(F.col("text")).alias("h")), "benchmark-suspects")
        begun = (
            hit.select("doc_id", F.posexplode(bind(F.col("h"), shingle_hashes)).alias("at", "shingle"))
            .join(shingles.select("shingle", "n").distinct(), "shingle")
            .groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("begun"))
        )
        start = F.greatest(F.lit(0), F.least(F.col("w.at"), F.size("h") - F.col("w.n")))
        windows = hit.join(begun, "doc_id").select("doc_id", "h", F.explode("begun").alias("w")).select(
            "doc_id", start.alias("start"), F.col("w.n").alias("n"), F.slice("h", start + 1, F.col("w.n")).alias("h")).distinct()
        printed = step(windows.select("doc_id", "start", "n", simhash(F.col("h")).alias("print"), shingle_hashes(F.col("h")).alias("ws")), "window-prints")
        index = weighted.select("item_id", "n", "item_print", "s", F.explode(_block_keys(F.col("item_print"), True)).alias("key"))
        common = F.aggregate(F.filter("s", lambda x: F.array_contains("ws", x["shingle"])), F.lit(0.0), lambda a, x: a + x["weight"])
        item_weight = F.aggregate("s", F.lit(0.0), lambda a, x: a + x["weight"])
        foreign = F.size(F.array_except("ws", F.transform("s", lambda x: x["shingle"])))
        return stored(
            printed.withColumn("key", F.explode(_block_keys(F.col("print"), False))).join(index, ["n", "key"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .withColumn("similarity", common / (item_weight + foreign)).where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "n")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.n").alias("n_words"), "best.similarity"),
            "benchmark-leaks")


def find_document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the similarity."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
