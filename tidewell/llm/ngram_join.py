"""Exact Jaccard self-join of documents by their word n-grams, and the groups it links.

The Jaccard distance is a metric, so a pivot's distances tell which documents can be near each
other: two documents within ``r`` differ by at most ``r`` in their distance to any pivot. Among
unrelated texts every distance is 1, though, and pivots tell nothing. So regions are first formed
from documents that agree on one part of their sets, which documents within ``r`` always do; then
each region is joined around a pivot:

* every document of a large region is compared with its pivot, near ones are linked to it, and
  the region is cut into rings by that distance, each joined together with the next ring;
* within a task, documents are ordered by their distance to the first one, and each is compared
  with those behind it up to ``r`` further out, until all are in one group;
* what is still too large for a task is dealt into blocks, and every pair of blocks is joined.

Copies are one document throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import Steps, link_groups, read_table, releasing, rows_named, rows_perhaps_named, stored
from tidewell.llm.shingles import Shingler, mix

#: A task joins regions of up to about this many shingles, all documents taken together.
REGION_SHINGLES = 1_000_000


@lru_cache(maxsize=None)
def _bands(percent: int, upto: int) -> tuple[int, ...]:
    """Sizes at which bands begin; near documents lie in the same band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= upto:
        edges.append(edges[-1] * 100 // percent + 1)
    return tuple(edges)


@lru_cache(maxsize=None)
def _parts(percent: int, largest: int) -> tuple[int, int]:
    """(parts, equal parts beyond the first) of near sets of up to ``largest`` shingles.

    Near sets differ in at most ``d`` shingles, so of d + 1 + s parts at least s + 1 are equal.
    """
    d = 2 * largest * (100 - percent) // (100 + percent)
    # A part holds (100 + percent) / (3 * (100 - percent)) shingles on average: some are empty.
    spare = min(d, 2 + d // 2 + int(3 * d * np.exp(-(100 + percent) / (3 * (100 - percent)))))
    return d + 1 + spare, spare


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Hashes of the parts of a set, and how many equal ones near sets have beyond the first.

    There are two series of parts, for near sets of the same and of the neighbouring band; the
    last bit of a hash tells them apart.
    """
    n = len(shingles)
    if not n:
        return np.empty(0, np.uint64), [0, 0]
    edges = _bands(percent, 1 << (2 * n).bit_length())
    band = int(np.searchsorted(edges, n, "right"))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)))
    found, more = [], [0, 0]
    for level in (band, band + 1):  # the second meets documents of the next band
        parts, spare = _parts(percent, edges[level] - 1)
        at = np.searchsorted(shingles, np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))
        at = np.concatenate(([0], at, [n]))
        full = at[1:] > at[:-1]
        empty = parts - int(full.sum())
        if empty > spare:
            full[:] = True
        more[level % 2] = max(0, spare - empty)
        part = np.flatnonzero(full)
        hashed = mix((sums[at[part + 1]] - sums[at[part]]) + mix(part.astype(np.uint64) * np.uint64(4096) + np.uint64(level)))
        found.append(hashed & ~np.uint64(1) | np.uint64(level % 2))
    return np.concatenate(found), more


def shared(shingles: np.ndarray, others: np.ndarray) -> int:
    return len(np.intersect1d(shingles, others, assume_unique=True))


def join_region(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that connect the near documents of a region that fits in memory."""
    sizes = np.array([len(s) for s in sets])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(names), np.int32)

    def compare(own: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marked[own] = 1
        common = np.add.reduceat(marked[codes], np.cumsum(sizes) - sizes)
        marked[own] = 0
        union = len(own) + sizes - common
        return 100 * common >= percent * union, 1 - common / union

    _, distance = compare(codes[:sizes[0]], codes, sizes)
    order = np.argsort(distance, kind="stable")
    starts = np.cumsum(sizes) - sizes
    codes = np.concatenate([codes[starts[i]:starts[i] + sizes[i]] for i in order])
    ids, sizes, distance = [ids[i] for i in order], sizes[order], distance[order]
    starts = np.append(0, np.cumsum(sizes))
    last = np.searchsorted(distance, distance + (1 - percent / 100) + 1e-9, "right")
    links, group = [], np.arange(len(ids))
    for i in range(len(ids) - 1):
        behind = slice(i + 1, last[i])
        if last[i] <= i + 1 or (group[behind] == group[i]).all():
            continue
        linked, _ = compare(codes[starts[i]:starts[i + 1]], codes[starts[i + 1]:starts[last[i]]], sizes[behind])
        for j in np.flatnonzero(linked) + i + 1:
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of every row of ``docs`` (doc_id, text), and its further columns."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]

    @releasing
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(size)
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.iloc[at:at + 500]
                yield part[others].assign(id=part["doc_id"], shingles=[shingler.shingles(t).view(np.int64) for t in part["text"]])

    types = {"id": docs.schema["doc_id"].dataType, **{c: docs.schema[c].dataType for c in others}}
    return docs.mapInPandas(listed, ", ".join([*(f"{c} {t.simpleString()}" for c, t in types.items()), "shingles array<long>"]))


def set_keys(docs: DataFrame, size: int, describe: Callable[[np.ndarray], tuple], columns: dict[str, str]) -> DataFrame:
    """(doc_id, n_shingles, set_key) and ``columns`` (name: type), which hold what ``describe`` makes of each set.

    Rows with equal sets agree in all but the doc_id. No later step needs the texts for these columns.
    """
    @releasing
    def summarised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(size)
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.iloc[at:at + 500]
                found = [(len(s), int(mix(s).sum(dtype=np.uint64).view(np.int64)), *describe(s))
                         for s in map(shingler.shingles, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"]} | {
                    name: [row[k] for row in found] for k, name in enumerate(["n_shingles", "set_key", *columns])})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        summarised, ", ".join([f"doc_id {id_type}, n_shingles long, set_key long", *map(" ".join, columns.items())]))


def distinct_sets(every: DataFrame) -> DataFrame:
    """(n_shingles, set_key, id): each set that isn't empty, with the smallest doc_id that has it, and its sketch if any."""
    sketch = [F.first("sketch").alias("sketch")] if "sketch" in every.columns else []
    return every.where("n_shingles > 0").groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("id"), *sketch)


def with_groups(every: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row, from the groups of the distinct sets."""
    named = texts.join(groups, "id", "left").select(
        "n_shingles", "set_key", F.coalesce("group", "id").alias("component_id"))
    return every.join(named, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def join_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link when 100 * shared shingles >= ``percent`` * all their shingles.
    ``component_id`` is the smallest doc_id reachable by links. Null and empty texts and those
    without words have no shingles and link with nothing. Copies are linked with each other.
    Every row needs a doc_id of its own; give rows without one a key first.
    """
    def signed(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        parts, more = signatures(shingles, percent)
        return *(parts[parts & np.uint64(1) == series].view(np.int64) for series in (0, 1)), more

    with Steps() as step:
        every = step(set_keys(docs, size, signed, {
            "parts_0": "array<long>", "parts_1": "array<long>", "more": "array<int>"}), "set-keys")
        texts = step(distinct_sets(every.select("doc_id", "n_shingles", "set_key")), "distinct-sets")
        # One series at a time takes half the disk.
        same_band, next_band = (_rarest_parts(every.select(
            F.col("doc_id").alias("id"), F.get("more", F.lit(series)).alias("more"), F.explode(f"parts_{series}").alias("part")),
            step) for series in (0, 1))
        # Of equal sets only the one in ``texts`` is compared; it is looked up now that few parts are left.
        agreeing = step(beside_first(same_band.union(next_band).join(texts, "id", "left_semi")), "equal-parts")
        groups = near_groups(agreeing, texts, docs, size, percent)
        return stored(with_groups(every, texts, groups), "near-documents")


def _rarest_parts(parts: DataFrame, step: Steps) -> DataFrame:
    """(id, part) for the parts of one series (id, more, part) that near documents must still agree on.

    Near documents agree on ``more`` parts and another one, so the rarest part they share is left
    when each gives up its ``more`` most frequent ones. A document that merely holds a common
    passage gives up all parts of that passage. Holders are counted before the shuffle, so a
    part of a very common passage is no task's burden.
    """
    common = step(parts.groupBy("part").agg(F.count("*").alias("holders")).where("holders > 1"), "common-parts")
    by_holders = Window.partitionBy("id").orderBy(F.desc("holders"), "part")
    return step(
        parts.join(common, "part")
        .withColumn("place", F.row_number().over(by_holders)).where("place > more").select("id", "part"), "rare-parts")


def beside_first(keys: DataFrame) -> DataFrame:
    """(part, id, first): every id that shares a part with a smaller one, beside the smallest that has it.

    Keys are dealt out by part once, for the search of the smallest and for the join. Spark sees that
    both need the same rows only if both leave out nulls.
    """
    keys = keys.where("id IS NOT NULL AND part IS NOT NULL").repartition("part")
    firsts = keys.groupBy("part").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    return keys.join(firsts.drop("last"), "part").where("first <> id")


def near_groups(agreeing: DataFrame, texts: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, group) of the documents that have a near one, found by comparing whole sets.

    ``agreeing`` (part, id, first) must connect every two near documents through one part.
    """
    with Steps() as step:
        whole, cut = _regions(agreeing, texts.select("id", F.col("n_shingles").alias("n")), step)
        id_type = docs.schema["doc_id"].dataType.simpleString()
        # A text takes its region along, so its set is shuffled only once, to the others of the region.
        placed = whole.select(F.col("id").alias("doc_id"), "region")
        near = shingle_sets(rows_perhaps_named(docs.select("doc_id", "text"), placed, "doc_id").join(placed, "doc_id"), size)
        links = near.groupBy("region").applyInPandas(_joining(percent), f"a {id_type}, b {id_type}")
        if not cut.isEmpty():
            held = cut.select(F.col("id").alias("doc_id"))
            sets = step(shingle_sets(rows_named(docs.select("doc_id", "text"), held, "doc_id"), size), "shingle-sets")
            links = links.union(_join_regions(cut, sets, id_type, percent, step))
        return link_groups(step(links, "near-links"))


def _joining(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """``join_region`` for the rows (id, shingles) of a region."""
    def joined(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id")
        return pd.DataFrame(join_region(cell["id"].tolist(), cell["shingles"].tolist(), percent), columns=["a", "b"])

    return joined


def _with_totals(regions: DataFrame) -> DataFrame:
    """Adds each region's shingles and its pivot, the smallest id."""
    return regions.join(regions.groupBy("region").agg(F.sum("n").alias("total"), F.min("id").alias("pivot")), "region")


def _regions(agreeing: DataFrame, sizes: DataFrame, step: Steps) -> tuple[DataFrame, DataFrame]:
    """(id, region, n, total, pivot), twice: near documents share a region in one of the two.

    Documents connected by equal parts are one region; the first table has those that fit in a task.
    One too large is mostly a chain through parts that hold a single common phrase, so there each
    equal part makes a region, in the second table; parts with the same documents make one.
    """
    connected = link_groups(agreeing.select(F.col("first").alias("a"), F.col("id").alias("b")))
    sized = step(_with_totals(connected.select("id", F.xxhash64("group").alias("region")).join(sizes, "id")), "regions")
    large = F.col("total") > REGION_SHINGLES
    within = agreeing.join(sized.where(large).select("id"), "id", "left_semi")
    same_documents = within.groupBy("part").agg(
        F.xxhash64(F.min("first"), F.sum(F.xxhash64("id").cast("decimal(20,0)"))).alias("region"))
    by_part = within.join(same_documents, "part").select("region", F.explode(F.array("first", "id")).alias("id")).distinct()
    return sized.where(~large), step(_with_totals(by_part.join(sizes, "id")), "cut-regions")


def _join_regions(sized: DataFrame, sets: DataFrame, id_type: str, percent: int, step: Steps) -> DataFrame:
    """Links (a, b) that connect all near documents of each region."""
    r = 1 - percent / 100

    @releasing
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            common = np.array([shared(p, s) for p, s in zip(b["pivot_shingles"], b["shingles"])], dtype=int)
            union = b["n"] + b["pivot_shingles"].map(len) - common
            yield b[["region", "pivot", "id", "n"]].assign(
                linked=100 * common >= percent * union, ring=((1 - common / union) / r).astype(int))

    large = F.col("total") > REGION_SHINGLES
    within = rows_named(sets, sized.where(large).select("id"), "id")
    pivots = sized.where(large & (F.col("id") == F.col("pivot"))).select("region", "pivot").join(
        within.select(F.col("id").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
    around = step(
        sized.where(large).select("region", "id", "n").join(within, "id").join(pivots, "region")
        .mapInPandas(measured, f"region long, pivot {id_type}, id {id_type}, n long, linked boolean, ring int"),
        "around-pivots")
    rings = around.select("region", "id", "n", "linked", F.explode(F.array("ring", F.col("ring") - 1)).alias("ring"))
    # A ring whose documents are all linked to the pivot is one group already.
    totals = rings.groupBy("region", "ring").agg(F.sum("n").alias("total"), F.every("linked").alias("done")).where("not done")
    cells = sized.where(~large).select("region", "id", F.lit(-2).alias("ring"), "total").union(
        rings.join(totals, ["region", "ring"]).select("region", "id", "ring", "total"))
    blocks = F.ceil(2 * F.col("total") / REGION_SHINGLES).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pairs = F.when(F.col("total") <= REGION_SHINGLES, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j"))))
    near = (cells.select("region", "ring", "id", F.explode(pairs).alias("pair")).join(sets, "id")
            .groupBy("region", "ring", "pair").applyInPandas(_joining(percent), f"a {id_type}, b {id_type}"))
    return near.union(around.where("linked and id <> pivot").select("pivot", "id"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least nine tenths the same."""
    return join_documents(read_table(spark, data_dir, "documents"), size=3, percent=90)
