"""What several text operators share: words, held-out rows, stored steps, link groups."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.session import work_path

#: What separates words: space and the control characters from tab to carriage return.
WORD_GAP = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it.

    A plain expression that a lambda refers to is computed anew for each array element.
    """
    return F.transform(F.array(value), lambda v: use(v))[0]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` over a task's batches; once its rows end, memory it no longer uses goes back to the system.

    A Python worker waits up to a minute for another task. What its allocators would keep for
    reuse, often more than all that it still needs, counts against the executor meanwhile.
    """
    @wraps(work)
    def worked(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return worked


#: Deletes a query's shuffle files once it has run, instead of when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _folder(spark: SparkSession, path: str):
    """(file system, path) of a stored step, as the JVM sees them."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def _write(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = work_path(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    files, folder = _folder(spark, path)
    files.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step to the shared folder and read it back, so no later step repeats it.

    The lineage ends at files every executor can reach: a lost executor costs the tasks it
    ran, not the step. The folder goes when the session's JVM ends; for a step that is needed
    only for a while, use ``Steps``.
    """
    return _write(df, purpose)[0]


class Steps:
    """Stores steps like ``stored`` and deletes them when the block ends.

    What leaves the block must not read them any more: store it with ``stored`` inside.
    """

    def __enter__(self) -> Steps:
        self._paths: list[tuple[SparkSession, str]] = []
        return self

    def __call__(self, df: DataFrame, purpose: str) -> DataFrame:
        result, path = _write(df, purpose)
        self._paths.append((df.sparkSession, path))
        return result

    def drop_last_but(self, keep: int) -> None:
        """Delete all but the ``keep`` latest steps now."""
        old, self._paths = self._paths[:len(self._paths) - keep], self._paths[len(self._paths) - keep:]
        for spark, path in old:
            files, folder = _folder(spark, path)
            files.delete(folder, True)

    def __exit__(self, *error: object) -> None:
        self.drop_last_but(0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: 64-bit words in the table of ``rows_perhaps_named``: about 20 MB at most, for any number of ids.
MARK_WORDS = 1 << 18


def rows_perhaps_named(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among those of ``ids``, and a few others, without a shuffle of ``rows``.

    Each id sets a bit, chosen by its hash, in a small table that all tasks get, and rows whose bit
    isn't set are dropped where they are read.
    """
    place = F.pmod(F.xxhash64(key), F.lit(64 * MARK_WORDS))
    bit = place.bitwiseAND(63).cast("int")
    word = F.shiftright(place, 6)
    marks = ids.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = (word == F.col("_word")) & (F.bit_get("_bits", bit) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi")


def rows_named(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among those of ``ids``, as a semi-join gives them.

    A semi-join of two large sides shuffles every row, texts included. Here only the rows that are
    perhaps named are shuffled for the exact join.
    """
    return rows_perhaps_named(rows, ids, key).join(ids.select(key), key, "left_semi")


def drawn(hashed: Column, wanted: int, total: int) -> Column:
    """True for about ``wanted`` of ``total`` rows, by a 64-bit hash; for all if there are no more.

    The share is exact to 64 bits, so a few thousand rows are drawn from any number of them.
    """
    if wanted >= total:
        return F.lit(True)
    return hashed < F.lit((wanted << 64) // total - (1 << 63)).cast("long")


def labelled_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Labels a model may learn from: (doc_id, label), about ``max_rows`` rows at most.

    Held-out rows and null labels are left out; the choice hashes the id, so it repeats.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull()).select("doc_id", label)
    return usable.where(drawn(F.xxhash64("doc_id"), max_rows, usable.count()))


#: Links that one task joins at once, a few megabytes; more are joined in passes over the cluster.
TASK_LINKS = 200_000


def _join_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(id, group) for links that fit in a task."""
    root: dict = {}

    def top(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for b in batches:
        for one, other in zip(b["a"].tolist(), b["b"].tolist()):
            one, other = top(one), top(other)
            root[max(one, other)] = min(one, other)
    ids = list(root)
    yield pd.DataFrame({"id": ids, "group": [top(x) for x in ids]})


def link_groups(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (a, b): one row (id, group) per linked id.

    ``group`` is the smallest id of the group. Up to TASK_LINKS links are joined by one task, which
    saves small inputs many jobs; the result is the same. For more, every pass first links each id's larger
    neighbours to its smallest one, then its smaller neighbours, until each group is a star
    around its smallest id; long chains take a logarithmic number of passes. A hot id is never
    gathered: both steps are minima, combined before the shuffle, and joins.
    """
    def larger_first(a: Column, b: Column) -> list[Column]:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    with Steps() as step:
        edges = step(links.where("a <> b").select(*larger_first(F.col("a"), F.col("b"))).distinct(), "links")
        if edges.count() <= TASK_LINKS:
            id_type = edges.schema["a"].dataType.simpleString()
            return stored(edges.coalesce(1).mapInPandas(_join_links, f"id {id_type}, group {id_type}"), "link-groups")
        while True:
            unfinished = (
                edges.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
                .union(edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").select("a"))
            )
            if unfinished.isEmpty():
                break
            around = edges.union(edges.select("b", "a"))
            smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
            hung = around.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
            smallest = hung.groupBy("a").agg(F.min("b").alias("root"))
            moved = hung.join(smallest, "a").select(F.explode(F.array(
                F.struct("a", F.col("root").alias("b")), F.struct(*larger_first(F.col("b"), F.col("root"))))).alias("e"))
            edges = step(moved.select("e.*").where("a <> b").distinct(), "links")
            step.drop_last_but(1)
        return stored(edges.select(F.col("a").alias("id"), F.col("b").alias("group")).union(
            edges.select("b", "b").distinct()), "link-groups")
