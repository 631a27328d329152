"""Near copies by tensored MinHash, conversation repair and the Merkle manifest against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tidewell.llm import common
from tidewell.llm import conversation_repair as repair
from tidewell.llm import merkle_manifest as merkle
from tidewell.llm import ngram_join, tensored_minhash

WORD = re.compile("[^\x20\x09-\x0D]+")


def word_pairs(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))) if words else frozenset()


def test_near_copies_match_all_pairs(spark):
    draw = random.Random(8)
    vocabulary = [f"w{k}é" for k in range(400)]
    made = [draw.choices(vocabulary, k=draw.choice((30, 90, 200))) for _ in range(10)]
    texts = [" ".join(m) for m in made]
    for k in range(30):  # texts made up for the test: copies with more and more words changed
        changed = list(made[k % 10])
        for at in draw.sample(range(len(changed)), 1 + len(changed) * (k // 10) // 20):
            changed[at] = f"new{k}"
        texts.append(" ".join(changed))
    texts += [None, "", " \n\t ", "one", "One", "a b", texts[0], texts[0].upper(), "long " * 300_000]
    rows = list(enumerate(texts))
    sets = {i: word_pairs(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, part int, id string")
    got = tensored_minhash.group_near_copies(docs, size=2, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group) - 15
    assert tensored_minhash.group_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("grouped", [tensored_minhash.group_near_copies, ngram_join.join_documents])
def test_near_copies_do_not_shuffle_every_text(spark, monkeypatch, grouped):
    plans, write = [], common._write
    monkeypatch.setattr(common, "_write", lambda df, purpose: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, purpose))[1])
    docs = spark.createDataFrame([(i, f"a b c d {i // 2}") for i in range(8)], "doc_id long, text string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if each table were too large to broadcast
    try:
        grouped(docs, size=2, percent=80)
    finally:
        spark.conf.set(threshold, before)
    shuffled = [plan for plan in plans if "text#" in plan and "SortMergeJoin" in plan]
    assert shuffled and all("BroadcastHashJoin" in plan for plan in shuffled)
    # Shingle sets go from their texts straight to their region; none is stored and joined once more.
    assert not any("FileScan" in line and re.search(r"\bshingles#", line) for plan in plans for line in plan.splitlines())


@pytest.mark.parametrize("grouped", [tensored_minhash.group_near_copies, ngram_join.join_documents])
def test_near_copies_with_repeated_and_missing_ids_and_texts(spark, grouped):
    text = " ".join(f"w{k}" for k in range(60))  # made up for the test, like the others
    rows = [(1, None), (2, text), (2, text), (3, text + " end"), (4, ""), (5, text), (5, text), (6, "other words"), (None, "no id")]
    got = grouped(spark.createDataFrame(rows, "doc_id long, text string"), size=2, percent=80).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter(
        [(1, 1), (2, 2), (2, 2), (3, 2), (4, 4), (5, 2), (5, 2), (6, 6), (None, None)])


@pytest.mark.parametrize("words", [common.MARK_WORDS, 1])
def test_rows_named_are_those_of_a_semi_join(spark, monkeypatch, words):
    monkeypatch.setattr(common, "MARK_WORDS", words)  # with one word, most rows share a bit with a named one
    rows = spark.createDataFrame([(k % 500 if k % 7 else None, k) for k in range(1000)], "id long, n long")
    ids = spark.createDataFrame([(k,) for k in [None, *range(0, 600, 9), 9]], "id long")
    named = {r.n for r in common.rows_named(rows, ids, "id").collect()}
    assert named == {k for k in range(1000) if k % 7 and k % 500 % 9 == 0}


def plain_repair(codes: str) -> tuple[int, str]:
    """Tries every row of edits with up to two insertions."""
    found = []
    for inserted in range(3):
        for edits in product("DIKR", repeat=len(codes) + inserted):
            if edits.count("I") != inserted:
                continue
            options, cost, at = [""], 0, 0
            for e in edits:
                code = "" if e == "I" else codes[at]
                at += e != "I"
                if code == "d" and e != "D":
                    break
                cost += {"D": 2, "I": 5, "K": 0, "R": 1}[e] + 5 * (e in "KR" and code.isupper())
                if e != "D":
                    options = [o + r for o in options for r in (code.lower() if e == "K" else "ua")]
            else:
                if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                    found.append((cost, "".join(edits)))
    return min(found)


def test_cheapest_edits_match_trying_all():
    draw = random.Random(2)
    for _ in range(150):
        codes = "".join(draw.choices("suaxSUAXd", k=draw.randrange(6)))
        assert repair.cheapest_edits(codes, 0, repair.ENDS, True) == plain_repair(codes), codes


def test_chunks_give_the_same_repair_as_one_piece():
    draw = random.Random(3)
    for _ in range(200):
        codes = "".join(draw.choices("suaxSUAd", weights=[1, 9, 9, 1, 1, 1, 1, 2], k=draw.randrange(1, 24)))
        size = draw.randrange(1, 9)
        parts = [codes[k:k + size] for k in range(0, len(codes), size)]
        way = repair.best_way([repair.chunk_cells(p, k == 0, k == len(parts) - 1) for k, p in enumerate(parts)])
        assert (sum(c["cost"] for c in way), "".join(c["audit"] for c in way)) == repair.cheapest_edits(codes, 0, repair.ENDS, True)


def test_repaired_conversations(spark):
    long_talk = [(7, n, ("user", "assistant")[n % 2], f"Message {n}.") for n in range(700)]
    rows = [  # chat turns made up for the test
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Go on."), (2, 1, "user", "Go on."), (2, 2, "assistant", " "), (2, 5, "user", "Yes!"),
        (None, None, None, None), (2**60 + 1, 3, "assistant", "No end"), (4, None, "user", "A."), (4, 1, "bot", "B.\n"), *long_talk]
    talks = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, size string")
    chunks = repair.repair_conversations(talks)
    got = {r.conv_id: tuple(r)[1:] for r in repair.summaries(chunks).collect()}

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi.")),
        2: (2, 1, 1, 0, 1, 5, "KDDR", sha("user:Go on.\nassistant:Yes!")),
        None: (0, 1, 0, 0, 0, 2, "D", sha("")),
        2**60 + 1: (0, 0, 0, 1, 0, 2, "D", sha("")),
        4: (0, 0, 0, 0, 1, 1, "KR", sha("user:A.\nassistant:B.\n")),
        7: (0, 0, 0, 0, 0, 0, "K" * 700, sha("\n".join(f"{r}:{t}" for _, _, r, t in long_talk))),
    }
    texts = repair.repaired_messages(chunks).where("conv_id = 2").orderBy("place").collect()
    assert [(r.turn, r.role, r.text) for r in texts] == [(0, "user", "Go on."), (5, "assistant", "Yes!")]
    assert repair.summaries(repair.repair_conversations(talks.limit(0))).count() == 0


def sha(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_proofs(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and the siblings of every node from the bottom up."""
    siblings, above = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in above[k]:
                    siblings[leaf] += [nodes[j] for j in run if j != k]
        above = [[leaf for k in run for leaf in above[k]] for run in runs]
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 1, "": 9, "de": 70, "en": 4200, "é": 8}
    rows = [(n * 10 + k, lang, f"text {n}") for k, (lang, size) in enumerate(sizes.items()) for n in range(size)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, position int").repartition(5)
    changed = F.when(F.col("doc_id") % 7 == 0, F.lit("other")).otherwise(F.col("text"))
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    got = {r.doc_id: r for r in merkle.prove_rows(docs.select(
        "doc_id", "lang", leaf.alias("leaf"), merkle.leaf_digest(F.col("doc_id"), F.col("lang"), changed).alias("claimed"))).collect()}
    leaves = {i: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text))) for i, lang, text in rows}
    groups = [[i for i, own, _ in rows if own == lang] for lang in sizes]
    trees = [plain_proofs([leaves[i] for i in ids]) for ids in groups]
    root, further = plain_proofs([top for top, _ in trees])
    assert len(got) == len(rows)
    for ids, (top, siblings), rest in zip(groups, trees, further):
        for i, own in zip(ids, siblings):
            r = got[i]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaves[i], top, root, sha(*own, *rest))
            assert r.verified == (r.folded_root == root) == (i % 7 != 0)
    # Folding the one row of the first group: its changed digest stands for the whole subroot.
    changed_leaf = sha("1:0", "-", "5:other")
    tops = [top for top, _ in trees]
    assert got[0].folded_root == plain_proofs([changed_leaf, *tops[1:]])[0]
    assert merkle.prove_rows(docs.select("doc_id", "lang", leaf.alias("leaf"), leaf.alias("claimed")).limit(0)).count() == 0
