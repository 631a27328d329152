"""Removal of long strings that occur more than once in a corpus, byte for byte.

Sorting every suffix of a large corpus is wasteful, as most strings occur once. Each window of
``LENGTH`` bytes is therefore assigned to its anchor, the smallest hash of the short strings in
it. Equal windows have equal anchors, so only windows whose anchor occurs again can repeat. They
are brought together by anchor and found by suffix sorting; equal pieces are sorted once. Where a
passage is so common that the pieces around it are more than a task sorts at a time, their windows
are counted by hash instead, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import Steps, read_table, releasing, stored
from tidewell.llm.suffix_sort import repeated_starts

LENGTH = 200
GRAM = 64
#: Bytes cut or sorted at a time.
BLOCK = 1_000_000
_MANY = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def _join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0xD6E8FEB86659FD93) + b
    return x ^ (x >> np.uint64(32))


def _window_hashes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM bytes and of the ``length`` bytes from every position."""
    n, done = len(text) - length + 1, 0
    power, size, whole, gram = _MANY[text], 1, None, None
    while size <= length:
        if size == GRAM:
            gram = power
        if length & size:
            part = power[done:done + n]
            whole, done = (part if whole is None else _join_hashes(whole, part)), done + size
        power, size = _join_hashes(power[:-size], power[size:]) if 2 * size <= length else power, 2 * size
    return gram, whole


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text number, start, windows, anchor, content hash, periodic).

    Texts under ``length`` bytes have no window. ``periodic``: the anchor stands twice in the run,
    so its windows may repeat each other.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(texts), np.uint8)
    if len(text) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    gram, whole = _window_hashes(text, length)
    width = length - GRAM + 1
    anchor = _smallest(gram, width)
    first = np.append(True, anchor[1:] != anchor[:-1])
    first[starts[starts < len(anchor)]] = True
    at = np.flatnonzero(first)
    n = np.diff(np.append(at, len(anchor)))
    # Long runs are cut so that the first and the last window cover all their bytes.
    more = -(-n // length)
    at = np.repeat(at, more) + length * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
    end = np.append(at[1:], len(anchor))
    of = np.searchsorted(starts, at, "right") - 1
    end = np.minimum(end, starts[of] + sizes[of] - length + 1)
    keep = end > at
    at, end, of = at[keep], end[keep], of[keep]
    reach = np.arange(width)
    periodic = np.concatenate([
        (gram[at[k:k + 4096, None] + reach] == anchor[at[k:k + 4096], None]).argmax(1) + at[k:k + 4096]
        != end[k:k + 4096] - 1 + width - 1
        - (gram[end[k:k + 4096, None] - 1 + reach[::-1]] == anchor[at[k:k + 4096], None]).argmax(1)
        for k in range(0, len(at), 4096)]) if len(at) else np.empty(0, bool)
    content = _join_hashes(_join_hashes(whole[at], whole[end - 1]), (end - at).astype(np.uint64))
    return of, at - starts[of], end - at, anchor[at].view(np.int64), content.view(np.int64), periodic


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _sort_pieces(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated windows in pieces that hold every window with their anchors."""
    sizes, n = pieces["piece"].map(len).to_numpy(), pieces["n"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(pieces["piece"]), np.uint8)
    owner = np.repeat(np.arange(len(n)), n)
    wanted = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[owner]
    flags = np.zeros(len(text) + 1, bool)
    flags[repeated_starts(text, wanted, length)] = True
    flags[wanted[pieces["copies"].to_numpy()[owner] > 1]] = True
    low, high = _runs(flags)  # pieces end with length - 1 bytes that start no window
    of = np.searchsorted(starts, low, "right") - 1
    return pd.DataFrame({"anchor": pieces["anchor"].to_numpy()[of], "content": pieces["content"].to_numpy()[of],
                         "low": low - starts[of], "high": high - starts[of]})


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, end) in bytes: parts of texts covered by strings of ``length`` bytes that
    also start elsewhere, in the same or another row. Spans may overlap. ``length`` must be a
    multiple of 8, and at least 128. Every row must
    have a doc_id, and rows with the same one must be copies."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    @releasing
    def cut_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, texts = b["doc_id"].to_numpy(), [bytes(t) for t in b["text"]]
            block = np.cumsum([len(t) for t in texts]) // BLOCK
            for k in np.unique(block):
                here = np.flatnonzero(block == k)
                of, at, n, anchor, content, periodic = cut([texts[i] for i in here], length)
                yield pd.DataFrame({"doc_id": ids[here[of]], "at": at, "n": n, "anchor": anchor,
                                    "content": content, "periodic": periodic.astype(bool)})

    @releasing
    def sort_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for b in batches:
            held.append(b)
            if sum(x["n"].sum() + length * len(x) for x in held) < BLOCK:
                continue
            every = pd.concat(held)
            last = every["anchor"] == every["anchor"].iloc[-1]  # may go on in the next batch
            held = [every[last]]
            if not last.all():
                yield _sort_pieces(every[~last].drop_duplicates(["anchor", "content"]), length)
        if held:
            yield _sort_pieces(pd.concat(held).drop_duplicates(["anchor", "content"]), length)

    @releasing
    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for k in range(0, len(b), 1000):
                part = b.iloc[k:k + 1000]
                yield part[["anchor", "content", "copies"]].assign(windows=[
                    _window_hashes(np.frombuffer(p, np.uint8), length)[1].view(np.int64) for p in part["piece"]])

    raw = docs.where(F.octet_length("text") >= length).select("doc_id", F.col("text").cast("binary").alias("text"))
    with Steps() as step:
        pieces = step(raw.mapInPandas(
            cut_all, f"doc_id {id_type}, at int, n int, anchor long, content long, periodic boolean"), "anchored-pieces")
        again = pieces.groupBy("anchor").agg(
            F.count("*").alias("times"), (F.max("periodic") | (F.min("content") != F.max("content"))).alias("mixed"),
        ).where("times > 1 or mixed").select("anchor", "mixed")
        found = step(pieces.drop("periodic").join(again, "anchor"), "repeated-anchors")
        unlike = step(found.where("mixed").groupBy("anchor", "content").agg(
            F.min(F.struct("doc_id", "at", "n")).alias("one"), F.count("*").alias("copies")), "unlike-pieces")
        crowded = unlike.groupBy("anchor").agg(F.sum(F.col("one.n") + length).alias("size")).select(
            "anchor", (F.col("size") > BLOCK).alias("crowded"))
        shown = unlike.join(crowded, "anchor").select("anchor", "crowded", "content", "copies", "one.*").join(raw, "doc_id").select(
            "anchor", "crowded", "content", "copies", "n",
            F.substring("text", F.col("at") + 1, F.col("n") + length - 1).alias("piece"))
        by_sorting = (
            shown.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(sort_all, "anchor long, content long, low int, high int")
        )
        windows = shown.where("crowded").select("anchor", "content", "copies", "piece").mapInPandas(
            hash_windows, "anchor long, content long, copies long, windows array<long>").select(
            "anchor", "content", "copies", F.posexplode("windows").alias("low", "window"))
        common = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("times")).where("times > 1")
        by_counting = windows.join(common, ["anchor", "window"]).select("anchor", "content", "low", F.col("low") + 1)
        parts = found.where("mixed").join(by_sorting.union(by_counting), ["anchor", "content"]).select(
            "doc_id", (F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high") + length - 1).alias("end"))
        return stored(parts.union(
            found.where("not mixed").select("doc_id", "at", F.col("at") + F.col("n") + length - 1)), "repeated-spans")


def _with_rest(docs: DataFrame, length: int) -> DataFrame:
    """(document, rest): each row whole, and what is left of its text (n_bytes, spans, kept).

    Spans are found and joined by a hash of id and text, so rows whose id is missing or stands
    twice are treated like all others.
    """
    def removed(texts: pd.Series, found_spans: pd.Series) -> pd.DataFrame:
        spans, kept = [], []
        for text, found in zip(texts, found_spans):
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(e for span in merged for e in span), len(text)]
            kept.append(b"".join(text[s:e] for s, e in zip(edges[::2], edges[1::2])))
            spans.append([{"start": s, "end": e} for s, e in merged])
        return pd.DataFrame({"n_bytes": texts.map(len), "spans": spans, "kept": kept})

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("document"))
    spans = repeated_spans(keyed.select(F.col("row_key").alias("doc_id"), "document.text"), length).groupBy(
        F.col("doc_id").alias("row_key")).agg(F.collect_set(F.struct("start", "end")).alias("found_spans"))
    cut_out = F.pandas_udf(removed, "n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
    text = F.coalesce("document.text", F.lit("")).cast("binary")
    return keyed.join(spans, "row_key", "left").select("document", cut_out(text, "found_spans").alias("rest"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row: the removed byte runs and the bytes left.

    A null text is empty. All occurrences go, the first included.
    """
    return _with_rest(docs.select("doc_id", "text"), length).select("document.doc_id", "rest.*")


def clean_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated strings taken out of ``text``; a character cut in two goes too."""
    def whole_characters(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: bytes(b).decode("utf-8", "ignore"))

    text = F.pandas_udf(whole_characters, "string")("rest.kept").alias("text")
    return _with_rest(docs, length).select(
        *(text if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing strings of 200 bytes that occur twice takes from each document, and a digest of the rest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
