"""Quality rules: text statistics and a learned list of threshold rules, all in Spark expressions.

The rules are learned by sequential covering: a rule (a conjunction of thresholds) is grown until
it is pure, pruned on rows it was not grown on, and the rows it covers are set aside before the
next rule is grown. The list becomes one ordered CASE expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import bind, labelled_sample, read_table, stored, words

WINDOW = 5
#: Ratios the rules test, as SQL over the counts of ``with_statistics``.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "dup_lines_per_100_words": "100 * n_dup_lines / greatest(n_words, 1)",
    "n_words": "double(n_words)",
}


@dataclass(frozen=True)
class Threshold:
    measure: str
    above: bool
    value: float

    def column(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return measure > self.value if self.above else measure <= self.value

    def covers(self, row: dict) -> bool:
        return (row[self.measure] > self.value) == self.above


def _windows(hashes: Column) -> Column:
    """One hash for every WINDOW consecutive words; none for shorter texts."""
    return F.when(F.size(hashes) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(hashes) - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
    )).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more; overlapping windows count once."""
    def starts(at: Column) -> Column:
        return F.array_compact(F.transform(at, lambda x, i: F.when(
            (x["h"] == F.get(at, i - 1)["h"]) | (x["h"] == F.get(at, i + 1)["h"]), x["i"])))

    in_order = F.array_sort(bind(
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), starts))
    covered = F.aggregate(
        in_order, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"),
                              (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered["n"])


def with_statistics(docs: DataFrame, *carry: Column) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of whole texts,
    and the columns ``carry``.

    A null text has no words. Words are runs of other characters than space and tab to carriage
    return; a repeated window is found by the 64-bit hash of its five words. Most texts repeat
    nothing, which comparing the number of distinct windows shows without sorting them.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        bind(bind(F.transform("words", lambda w: F.xxhash64(w)), _windows), _repeated_words)
        .cast("long").alias("n_repeat_words"),
    )
    return docs.select(
        *carry, "doc_id",
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        words(F.col("text")).alias("words"),
    ).withColumn("c", counted).drop("words").select(
        "*", "c.n_words", "c.word_chars", "c.n_repeat_words").drop("c")


def base_failed() -> Column:
    """The fixed rule before the learned ones: under ten words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _grow(rows: list[dict]) -> list[Threshold]:
    """Add the threshold with the best information gain until only bad rows are covered."""
    import numpy as np

    rule: list[Threshold] = []
    while rows and not all(r["bad"] for r in rows) and len(rule) < len(MEASURES):
        bad = np.array([r["bad"] for r in rows], dtype=float)
        before, best = np.log2(bad.mean()) if bad.any() else 0.0, (0.0, None)
        for name in MEASURES:
            values = np.array([r[name] for r in rows])
            order = np.argsort(values, kind="stable")
            v, hits = values[order], np.cumsum(bad[order])
            cut = np.flatnonzero(v[1:] > v[:-1])  # a rule may only part unequal values
            for above in (False, True):
                found = hits[-1] - hits[cut] if above else hits[cut]
                covered = len(v) - cut - 1 if above else cut + 1
                gain = found * (np.log2(np.maximum(found, 1e-9) / covered) - before)
                if len(cut) and gain.max() > best[0]:
                    k = cut[gain.argmax()]
                    best = gain.max(), Threshold(name, above, float((v[k] + v[k + 1]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        rows = [r for r in rows if best[1].covers(r)]
    return rule


def learn_rules(rows: list[dict], min_precision: float = 0.8, min_rows: int = 5) -> list[list[Threshold]]:
    """Ordered rules for bad texts from rows of MEASURES plus ``bad`` (0 or 1).

    Two thirds of the rows grow a rule and one third prunes it: its last thresholds go while that
    does not lower (bad - good) / covered there. Learning stops at the first rule that is right
    for less than ``min_precision`` of the rows it covers or covers fewer than ``min_rows``.
    """
    rules: list[list[Threshold]] = []
    while any(r["bad"] for r in rows):
        rule = _grow([r for i, r in enumerate(rows) if i % 3])

        def worth(conjunction: list[Threshold], on: list[dict]) -> float:
            hit = [r["bad"] for r in on if all(t.covers(r) for t in conjunction)]
            return (2 * sum(hit) - len(hit)) / len(hit) if hit else -1.0

        apart = rows[::3]
        while len(rule) > 1 and worth(rule[:-1], apart) >= worth(rule, apart):
            rule = rule[:-1]
        covered = [r for r in rows if all(t.covers(r) for t in rule)]
        if not rule or len(covered) < min_rows or sum(r["bad"] for r in covered) < min_precision * len(covered):
            break
        rules.append(rule)
        rows = [r for r in rows if not all(t.covers(r) for t in rule)]
    return rules


def verdict(rules: list[list[Threshold]]) -> Column:
    """The rules as one CASE: the number of the first rule that rejects a text, or null."""
    if not rules:
        return F.lit(None).cast("int")
    case = F
    for n, rule in enumerate(rules, 1):
        condition = rule[0].column()
        for threshold in rule[1:]:
            condition &= threshold.column()
        case = case.when(condition, n)
    return case


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> list[list[Threshold]]:
    """Learn the rules from about ``max_rows`` labelled documents that the fixed rule lets pass.

    ``labels.quality`` 0 marks a bad text. Held-out labels are not used. No labels: no rules.
    """
    sample = F.broadcast(labelled_sample(labels, "quality", max_rows))  # bounded by max_rows
    stats = with_statistics(docs.select("doc_id", "text").join(sample.select("doc_id"), "doc_id", "left_semi"))
    rows = (
        stored(stats, "rule-statistics").where(~base_failed()).join(sample, "doc_id")
        .select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"), *[F.expr(c).alias(n) for n, c in MEASURES.items()])
        .collect()
    )
    return learn_rules([r.asDict() for r in sorted(rows)])


def judge(docs: DataFrame, rules: list[list[Threshold]], *carry: Column) -> DataFrame:
    """Statistics of every document plus ``base_failed``, ``rule`` (the rule that rejects it) and ``kept``.

    Empty and null texts have no words and fail the fixed rule. Repeated rows stay repeated.
    """
    return (
        with_statistics(docs, *carry).withColumn("base_failed", base_failed())
        .withColumn("rule", F.when(~F.col("base_failed"), verdict(rules)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the fixed and the learned rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, fit_rules(docs, read_table(spark, data_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
