"""Repair of chat transcripts: the cheapest edits that give every conversation a proper structure.

A proper conversation is empty, or an optional system message and then user and assistant in turn.
Messages may be kept, given another role, deleted or inserted, each at a price. The edits form a
lattice of (messages done, last role); two searches cross it, one from its start and one from its
end, and meet on the cheapest paths. Of equally cheap ones the first by its edits' initials wins.

Long conversations are cut into chunks that are searched apart, from every role before to every
role after; then only the prices of the chunks decide which path is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import Steps, stored
from tidewell.llm.merkle_manifest import numbered

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: Messages of a conversation that are searched at a time.
CHUNK = 256
#: What may follow nothing (0), a system (1), user (2) and assistant message (3).
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: The role that a new or changed message gets after each of these.
MADE = ("u", "u", "a", "u")
NAMES = {"u": "user", "a": "assistant"}
CELLS = "array<struct<entry:int,exit:int,cost:long,audit:string>>"


def steps_from(codes: str, at: int, role: int, last: bool) -> Iterator[tuple[str, int, int, int]]:
    """(initial, price, messages done, last role) of each edit possible at a place of the lattice.

    ``codes`` has a letter for each message: its role's initial (x: another one), in upper case if
    the text is truncated, or d if it has to go. A chunk that isn't the last leaves insertions at
    its end to the next one.
    """
    made = FOLLOWS[role][MADE[role]]
    if at < len(codes):
        code = codes[at]
        yield "D", DELETE, at + 1, role
        if code != "d":
            price = TRUNCATED * code.isupper()
            if code.lower() in FOLLOWS[role]:
                yield "K", price, at + 1, FOLLOWS[role][code.lower()]
            yield "R", REROLE + price, at + 1, made
    if at < len(codes) or last:
        yield "I", INSERT, at, made


@lru_cache(maxsize=200_000)
def cheapest_edits(codes: str, entry: int, exits: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest way through a chunk, the first by its audit; None if there is none."""
    into: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for at in range(len(codes) + 1):
        for role in range(4):
            for _, price, to, then in steps_from(codes, at, role, last):
                into.setdefault((to, then), []).append((price, at, role))
    ahead: dict[tuple[int, int], tuple[int, str]] = {}
    behind: dict[tuple[int, int], int] = {}
    front, back = [(0, "", 0, entry)], [(0, len(codes), role) for role in exits]
    best = float("inf")
    # Going on while both ends together cost no more than the best finishes every equally cheap crossing.
    while (front or back) and (front[0][0] if front else 0) + (back[0][0] if back else 0) <= best:
        if front and (not back or front[0][0] <= back[0][0]):
            cost, audit, at, role = heappop(front)
            if (at, role) in ahead:
                continue
            ahead[at, role] = cost, audit
            best = min(best, cost + behind.get((at, role), best))
            for initial, price, to, then in steps_from(codes, at, role, last):
                if (to, then) not in ahead:
                    heappush(front, (cost + price, audit + initial, to, then))
                best = min(best, cost + price + behind.get((to, then), best))
        else:
            cost, at, role = heappop(back)
            if (at, role) in behind:
                continue
            behind[at, role] = cost
            best = min(best, cost + ahead.get((at, role), (best,))[0])
            for price, before, earlier in into.get((at, role), ()):
                if (before, earlier) not in behind:
                    heappush(back, (cost + price, before, earlier))
                best = min(best, cost + price + ahead.get((before, earlier), (best,))[0])

    def rest(at: int, role: int) -> str:
        audit = ""
        while at < len(codes) or role not in exits or behind[at, role]:
            audit, at, role = min(
                (audit + initial, to, then) for initial, price, to, then in steps_from(codes, at, role, last)
                if behind.get((to, then), best) + price == behind[at, role])
        return audit

    found = [ahead[len(codes), role][1] for role in exits if ahead.get((len(codes), role), (None,))[0] == best]
    for (at, role), (cost, audit) in ahead.items():
        for initial, price, to, then in steps_from(codes, at, role, last):
            if (to, then) not in ahead and cost + price + behind.get((to, then), float("inf")) == best:
                found.append(audit + initial + rest(to, then))
    return (int(best), min(found)) if found else None


def chunk_cells(codes: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a chunk from each role before it to each role after it."""
    cells = []
    for entry in (0,) if first else range(4):
        for exits in (ENDS,) if last else ((role,) for role in range(4)):
            found = cheapest_edits(codes, entry, exits, last)
            if found:
                cells.append({"entry": entry, "exit": exits[0], "cost": found[0], "audit": found[1]})
    return cells


def best_way(chunks: list[list[dict]]) -> list[dict]:
    """One cell for each chunk of a conversation, together the cheapest, then the first by audit.

    Ways to the same chunk end have as many messages behind them and no insertion last, so
    neither audit begins with the other and their order is settled before the next chunk.
    """
    reached = {0: (0, 0, None)}  # role: (cost, rank of the audit so far, the way as nested pairs)
    for cells in chunks:
        ways: dict[int, tuple] = {}
        for cell in cells:
            if cell["entry"] in reached:
                cost, rank, way = reached[cell["entry"]]
                option = (cost + cell["cost"], rank, cell["audit"])
                if cell["exit"] not in ways or option < ways[cell["exit"]][0]:
                    ways[cell["exit"]] = option, (way, cell)
        order = sorted(ways, key=lambda role: ways[role][0][1:])
        reached = {role: (ways[role][0][0], rank, ways[role][1]) for rank, role in enumerate(order)}
    _, _, way = min(reached.values(), key=lambda r: r[:2])
    taken = []
    while way:
        way, cell = way
        taken.append(cell)
    return taken[::-1]


def apply_edits(messages: list[dict], entry: int, audit: str) -> list[dict]:
    """The repaired messages (turn, role, text) of a chunk; inserted ones have no turn and an empty text."""
    repaired, at, role = [], 0, entry
    for edit in audit:
        message = {"turn": None, "text": ""} if edit == "I" else messages[at]
        at += edit != "I"
        if edit == "D":
            continue
        made = message["role"] if edit == "K" else NAMES[MADE[role]]
        repaired.append({"turn": message["turn"], "role": made, "text": message["text"]})
        role = FOLLOWS[role][made[0]]
    return repaired


def _fault() -> Column:
    """blank, duplicate, truncated or null: the first fault of a message."""
    return (F.when(~F.col("text").rlike("[^ \\t-\\r]"), "blank").when(F.col("position") > F.col("earliest"), "duplicate")
            .when(~F.col("text").rlike("[.!?][ \\t-\\r]*\\z"), "truncated"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, chunk, messages, entry, cost, audit) for every chunk of up to 256 messages.

    ``conversations``: (conv_id, turn, role, text). Messages are taken by turn, null first; those
    of one turn by role and text. A null role or text counts as one space. ``messages`` lists the
    given ones with their ``fault``: blank (no word), duplicate (same role and text earlier) or
    truncated (doesn't end with ``.``, ``!`` or ``?``), whichever comes first. ``audit`` has the
    initials of the edits: Keep (0), Rerole to user or assistant (1), Delete (2, required for blank
    and duplicate), Insert an empty message (5); a truncated message that stays costs 5 more. A null
    conv_id is one conversation. ``repaired_messages`` and ``summaries`` take this table.
    """
    def cells(codes: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([chunk_cells(*c) for c in zip(codes, first, last)])

    def chosen(chunks: pd.Series) -> pd.Series:
        return pd.Series([[{"chunk": n, "entry": c["entry"], "cost": c["cost"], "audit": c["audit"]}
                           for n, c in enumerate(best_way([list(x["cells"]) for x in all_chunks]))] for all_chunks in chunks])

    with Steps() as step:
        plain = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        rows = step(numbered(plain, "conv_id", ["turn", "role", "text"], step), "numbered-messages")
        same = [F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", F.lit(1), "role").alias("h2")]
        repeated = rows.groupBy(F.col("conv_id").alias("_conv"), *same).agg(
            F.min("position").alias("earliest"), F.count("*").alias("times")).where("times > 1").drop("times")
        initial = F.substring("role", 1, 1)
        code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
        chunks = step(
            rows.select("*", *same).join(
                repeated.select("_conv", F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), "earliest"),
                F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2")), "left")
            .withColumn("fault", _fault())
            .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(code)).otherwise(code))
            .groupBy("conv_id", F.floor(F.col("position") / CHUNK).alias("chunk"), "size")
            .agg(F.array_sort(F.collect_list(F.struct("position", "turn", "role", "text", "fault", "code"))).alias("messages")),
            "message-chunks")
        codes = F.array_join(F.transform("messages", lambda m: m["code"]), "")
        searched = chunks.select("conv_id", "chunk", F.pandas_udf(cells, CELLS)(
            codes, F.col("chunk") == 0, (F.col("chunk") + 1) * CHUNK >= F.col("size")).alias("cells"))
        ways = searched.groupBy(F.col("conv_id").alias("_conv")).agg(
            F.array_sort(F.collect_list(F.struct("chunk", "cells"))).alias("chunks")).select("_conv", F.explode(
                F.pandas_udf(chosen, "array<struct<chunk:long,entry:int,cost:long,audit:string>>")("chunks")).alias("way"))
        return stored(
            chunks.join(ways, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("way.chunk"))).select(
                "conv_id", "chunk", F.transform("messages", lambda m: F.struct(m["turn"].alias("turn"), m["role"].alias("role"), m["text"].alias("text"), m["fault"].alias("fault"))).alias("messages"),
                "way.entry", "way.cost", "way.audit"), "repaired-conversations")


def repaired_messages(chunks: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text): the messages after repair, ``place`` giving their order."""
    def repaired(messages: pd.Series, entry: pd.Series, audit: pd.Series) -> pd.Series:
        return pd.Series([apply_edits(*row) for row in zip(messages, entry, audit)])

    made = F.pandas_udf(repaired, "array<struct<turn:long,role:string,text:string>>")("messages", "entry", "audit")
    return chunks.select("conv_id", "chunk", F.posexplode(made).alias("at", "m")).select(
        "conv_id", F.struct("chunk", "at").alias("place"), "m.*")


def summaries(chunks: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of each conversation.

    ``gaps`` counts the turns missing between the first and the last; ``illegal`` the neighbours
    whose roles don't follow each other. The digest reads the repaired ``role:text`` lines as a
    stream, so the longest conversation needs no more memory than a chunk and its audit.
    """
    counts = ["blank", "duplicate", "truncated"]
    names = ["gaps", *counts, "illegal", "cost"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, role, digest, audit, begun, kept = None, [], "", hashlib.sha256(), [], False, None

        def finished() -> dict:
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            return now | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now is not None:
                        done.append(finished())
                    now = {"conv_id": row["conv_id"]} | dict.fromkeys(names, 0)
                    turns, role, digest, audit, begun = [], "", hashlib.sha256(), [], False
                for m in row["messages"]:
                    if m["turn"] is not None:
                        if not turns:
                            turns = [m["turn"], m["turn"], 1]
                        elif m["turn"] != turns[1]:
                            turns[1:] = m["turn"], turns[2] + 1
                    if m["fault"]:
                        now[m["fault"]] += 1
                    if role:
                        now["illegal"] += role + m["role"][:1] not in ("su", "ua", "au")
                    role = m["role"][:1] or " "
                now["cost"] += row["cost"]
                audit.append(row["audit"])
                for m in apply_edits(row["messages"], row["entry"], row["audit"]):
                    digest.update((begun * "\n" + m["role"] + ":" + m["text"]).encode())
                    begun = True
            if done:
                yield pa.RecordBatch.from_pylist(done, schema(batch))
            kept = schema(batch)
        if now is not None:
            yield pa.RecordBatch.from_pylist([finished()], kept)

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([batch.schema.field("conv_id"), *((n, pa.int64()) for n in names),
                          ("audit", pa.string()), ("repaired_sha256", pa.string())])

    id_type = chunks.schema["conv_id"].dataType.simpleString()
    return chunks.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(
        summed, f"conv_id {id_type}, {', '.join(n + ' long' for n in names)}, audit string, repaired_sha256 string")
