"""Text operators against brute force, exact round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.llm import (
    common, decontamination, licence_scan, licence_texts, ngram_join, page_text, pieces, quality_ranking,
    quality_rules, repeated_text, suffix_sort, token_counts, toxicity,
)
from tidewell.llm.common import drawn, link_groups, read_table

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, start int, n long, words string"


def odd_docs(spark, rows: list[tuple]):
    """Texts made up for the test, with further columns named like those the operators use."""
    return spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(4)
    vocabulary = [f"w{k}é" for k in range(300)]
    made = [" ".join(draw.choices(vocabulary, k=120)) for _ in range(12)]
    near = [" ".join(["changed", *m.split()[1:]]) for m in made[:4]]
    for k in range(12):  # about as near as the joins ask for, with a passage that others hold too
        changed = [*made[k % 3].split(), *made[11].split()[:40 * (k % 2)]]
        for at in draw.sample(range(len(changed)), 1 + k % 4):
            changed[at] = f"new{k}"
        near.append(" ".join(changed))
    mixed = [made[5] + "\n" + made[6][:400], "lead in " + made[6]]
    odd = [None, "", " \n\t ", "one", "One", "a b", "aa " * 400, "x" * 900, "x" * 901, made[0], made[0], "é" * 150]
    return list(enumerate(made + near + mixed + odd))


def sets_of(text: str | None, size: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize(("size", "percent", "region"), [(3, 90, 2_000_000), (5, 80, 200)])
def test_near_groups_match_all_pairs(spark, texts, monkeypatch, size, percent, region):
    monkeypatch.setattr(ngram_join, "REGION_SHINGLES", region)
    sets = {i: sets_of(t, size) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = ngram_join.join_documents(odd_docs(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("task_links", [common.TASK_LINKS, 10])
def test_link_groups_of_a_long_chain(spark, monkeypatch, task_links):
    monkeypatch.setattr(common, "TASK_LINKS", task_links)
    assert link_groups(spark.createDataFrame([], "a long, b long")).count() == 0
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in link_groups(links).collect()} == {(i, 0) for i in range(61)}


@pytest.mark.parametrize("block", [repeated_text.BLOCK, 1500])
def test_repeated_bytes_match_all_windows(spark, texts, monkeypatch, block):
    monkeypatch.setattr(repeated_text, "BLOCK", block)  # the small one has common passages counted by hash
    raw = {i: (t or "").encode() for i, t in texts}
    seen = Counter(t[k:k + 200] for t in raw.values() for k in range(len(t) - 199))
    for row in repeated_text.without_repeats(odd_docs(spark, texts)).collect():
        text = raw[row.doc_id]
        gone = {k + j for k in range(len(text) - 199) if seen[text[k:k + 200]] > 1 for j in range(200)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(text) if k not in gone)


def test_a_few_rows_are_drawn_from_any_number(spark):
    hashes = spark.range(200_000).select(F.xxhash64("id").alias("h"))
    share = hashes.where(drawn(F.col("h"), 10**10, 10**12)).count()
    assert 1_700 < share < 2_300
    least = spark.range(1).select(F.lit(-(1 << 63)).alias("h"))  # the first hash that a tiny share takes
    assert least.where(drawn(F.col("h"), 10_000, 10**13)).count() == 1


def test_suffix_sort_finds_repeated_starts():
    draw = random.Random(1)
    for letters in (b"ab", b"abc ", bytes(range(97, 123))):
        for _ in range(40):
            text = bytes(draw.choices(letters, k=100))
            text += text[3:20] * draw.choice((0, 1, 4))
            starts = np.arange(len(text) - 7)
            count = Counter(text[i:i + 8] for i in starts)
            found = suffix_sort.repeated_starts(np.frombuffer(text, np.uint8), starts, 8)
            assert found.tolist() == [i for i in starts if count[text[i:i + 8]] > 1]


def test_statistics_match_a_plain_count(spark, texts):
    for row in quality_rules.with_statistics(odd_docs(spark, texts)).collect():
        text = dict(texts)[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_learned_rules_separate_bad_rows():
    rows = [dict.fromkeys(quality_rules.MEASURES, 1.0) | {"symbols_per_word": k / 100, "bad": int(k > 60)} for k in range(100)]
    (rule,) = quality_rules.learn_rules(rows)
    assert [r["bad"] for r in rows] == [all(t.covers(r) for t in rule) for r in rows]


def test_tokens_and_pieces_match_their_libraries():
    import sentencepiece

    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(2)
    texts = ["", " ", "x<|endoftext|> y", "a" * 3000, "don't  I'll\n\n ok 12 3"]
    texts += ["".join(draw.choices(" \n\t ab'sé1日.\x1f", k=300)) for _ in range(60)]
    counter = token_counts.TokenCounter(os.path.join(folder, "byte_bpe_50k.json"))
    assert [counter.count(t, chunk=50, overlap=4) for t in texts] == counter.library_counts(texts)
    path = os.path.join(folder, "piece_bpe_32k.model")
    coder, library = pieces.PieceCoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    assert [coder.encode(t) for t in texts] == library.encode(texts)
    assert [coder.decode(coder.encode(t)) for t in texts] == texts


def test_piece_ids_stay_right_when_words_are_forgotten(monkeypatch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(pieces, "MAX_WORDS", 20)
    coder, library = pieces.PieceCoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [" ".join(f"word{k % 7} {chr(97 + k % 26)}{k * k}▁x  é{k}" for k in range(n, n + 30)) for n in range(0, 90, 10)]
    assert [coder.encode(t) for t in texts] == library.encode(texts)
    assert len(coder.units) <= 20 and len(coder.older_units) <= 20


def test_memory_goes_back_when_a_task_ends():
    def held() -> int:
        with open("/proc/self/smaps_rollup") as f:
            return next(int(line.split()[1]) for line in f if line.startswith("Pss_Anon:")) // 1024

    last = []

    def work(batches):
        for n in batches:
            texts = [bytes(600) for _ in range(n)]
            last.append(texts[-1])  # lies behind the others, so freeing them alone gives nothing back
            yield n

    before = held()
    assert list(common.releasing(work)(iter([300_000]))) == [300_000]
    assert held() - before < 60  # of about 180 MB


def test_benchmark_passages_are_found(spark):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    items = [(k, " ".join(draw.choices(words, k=60))) for k in range(5)] + [(9, None), (10, "too short")]
    changed = items[1][1].split()
    changed[2] = "other"
    docs = [(1, "before " + items[0][1].upper() + " after"), (2, " ".join(changed)), (3, " ".join(draw.choices(words, k=300))),
            (4, None), (5, ""), (6, items[2][1][:100])]
    found = decontamination.find_leaks(odd_docs(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == {(1, 0, 1), (2, 1, 0)}


def test_licences_match_whatever_their_spelling(spark):
    known = spark.createDataFrame([("L", "Some Licence\nuse it, freely!"), ("N", "Under the N licence.")], "licence string, text string")
    docs = odd_docs(spark, [(1, "Copyright (c) 2020 Somebody\nSOME LICENSE\n\nUse it freely"), (2, "A text.\nunder the N license"),
                            (3, None), (4, ""), (5, "...")])
    assert {tuple(r) for r in licence_scan.scan_licences(docs, known).collect()} == {(1, "L", True), (2, "N", False)}


def test_full_licence_texts_are_known_at_any_line_width(spark):
    full = {licence: text for licence, text in sorted(licence_texts.LICENCE_TEXTS, key=lambda x: len(x[1]))}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"} <= set(full)
    docs, expected = [], set()
    for licence, text in full.items():
        if len(text) < 500:
            continue
        for width in (60, 71, 80, 100, 10_000):  # paragraphs that name an owner keep their lines
            lines = [p if re.search(r"\(c\)|©|copyright \[", p.lower()) else textwrap.fill(p, width, break_on_hyphens=False,
                     break_long_words=False) for p in re.split(r"\n\s*\n", text)]
            expected.add((len(docs), licence, True))
            docs.append((len(docs), "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n" + "\n\n".join(lines)))
    known = spark.createDataFrame(licence_texts.LICENCE_TEXTS, "licence string, text string")
    got = {tuple(r) for r in licence_scan.scan_licences(odd_docs(spark, docs), known).where("whole_text").collect()}
    assert got == expected


@pytest.mark.parametrize(("score", "label"), [
    (quality_ranking.rank_documents, "quality"), (toxicity.score_document_toxicity, "toxic")])
def test_held_out_accuracy(spark, oracle_dir, score, label):
    scored = score(spark, oracle_dir)
    right = scored.where("held_out").join(read_table(spark, oracle_dir, "labels"), "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.9
    assert scored.count() == read_table(spark, oracle_dir, "documents").count()


def test_page_text_is_the_article(spark, oracle_dir):
    pages = read_table(spark, oracle_dir, "pages")
    model = page_text.fit_labeller(pages)
    # Pages made up for the test.
    story = "Words of a story that goes on for a while, told at length. " * 3
    html = (f"<nav><a href=x>Home</a></nav><article><h1>Title &amp; more</h1><p>{story}<p>{story}</article>"
            f"<section class='comments'><p>{story}</p></section><footer>End")
    made = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in page_text.extract_text(made, model).collect()}
    assert rows == {1: "\n".join(["Title & more", story.strip(), story.strip()]), 2: "", 3: ""}


def test_few_rows_are_drawn_from_any_number(spark):
    rows = spark.range(100_000).select(F.xxhash64("id").alias("h"))
    assert rows.where(drawn(F.col("h"), 5, 5)).count() == 100_000
    assert 800 < rows.where(drawn(F.col("h"), 600, 60_000)).count() < 1200
    # Of 10**12 rows 600 are wanted: those with the lowest hashes, down to the last bits.
    edge = spark.createDataFrame([(-2**63,), (-2**63 + 11_000_000_000,), (-2**63 + 12_000_000_000,)], "h long")
    assert edge.where(drawn(F.col("h"), 600, 10**12)).count() == 2


def test_a_labeller_that_saw_no_page_is_an_error(spark):
    pages = spark.createDataFrame([(1, "<article>a"), (2, "<article>b")], "page_id long, html string")
    with pytest.raises(ValueError, match="none of 2 pages"):
        page_text.fit_labeller(pages, max_pages=0)


def test_empty_tables(spark):
    docs = odd_docs(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.join_documents(docs, 5, 80).isEmpty()
    assert repeated_text.without_repeats(docs).isEmpty()
    assert decontamination.find_leaks(docs, items).isEmpty()
    assert quality_rules.judge(docs, quality_rules.fit_rules(docs, labels)).isEmpty()
    assert quality_ranking.score_quality(docs, quality_ranking.fit_ranking(docs, labels)).isEmpty()
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).isEmpty()
