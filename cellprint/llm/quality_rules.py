"""Quality rules: text statistics and a decision list learned from labels.

The statistics of each text are computed once. Sequential covering then learns
rules that recognise poor texts: a rule grows one threshold condition at a time
on two thirds of the labelled documents, is cut back to the prefix that does
best on the remaining third, and is kept while it is precise there; the texts
it covers are set aside and the next rule is grown. Thresholds come from the
values of good and of poor texts, so that a rare kind of poor text can be told
apart. Every step reads counts per feature bin, a small aggregate whatever the
number of labels. The finished list is one ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellprint.llm.store import saved
from cellprint.llm.words import covered_words, spaced_words, window_hash

#: Characters counted as symbols.
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window of the repetition measure.
REPEAT_WINDOW = 8
#: Fixed floor: fewer words, or a larger percentage of repeated words, fail.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Ratios the learned rules may test, by name.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "distinct_words": "n_distinct / n_words",
    "words_per_line": "n_words / n_lines",
}
#: Quantiles of all, good and poor texts between which thresholds are tried,
#: conditions per rule, rules per list.
BINS = 32
MAX_CONDITIONS = 3
MAX_RULES = 8
#: Share of poor texts among those a rule covers, on the pruning third, and the
#: fewest it must cover there. A rare kind may have fewer there: if those are all
#: poor, both figures are taken over all labelled texts.
MIN_PRECISION = 0.95
MIN_COVERED = 5


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: id, n_words, word_chars (characters in words),
    n_symbols, n_lines (lines with a word), n_dup_lines (those equal to an
    earlier one), n_repeat_words (words inside 8-word windows that occur at
    least twice) and n_distinct words. Null texts count as empty."""
    body, w = F.col("body"), F.col("w")
    windows = F.transform(
        F.when(F.size(w) >= REPEAT_WINDOW, F.sequence(F.lit(0), F.size(w) - REPEAT_WINDOW)),
        lambda at: window_hash(w, at, REPEAT_WINDOW))
    # Sorted by hash, equal windows are neighbours; texts without any skip this.
    placed = F.when(
        F.size(F.array_distinct("h")) < F.size("h"),
        F.sort_array(F.transform("h", lambda h, at: F.struct(h.alias("h"), at.alias("at")))))
    same = F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i - 1)["h"]) | (x["h"] == F.get("placed", i + 1)["h"]))
    spans = F.sort_array(F.transform(same, lambda x: F.struct(x["at"].alias("at"), F.lit(REPEAT_WINDOW).alias("len"))))
    return (
        docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
        .select("id", "body", spaced_words(body).alias("w"),
                F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
        .select(
            "id", F.size("w").alias("n_words"), F.length(F.array_join("w", "")).alias("word_chars"),
            (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, ""))).alias("n_symbols"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.size(F.array_distinct("w")).alias("n_distinct"), windows.alias("h"))
        .withColumn("placed", placed)
        .withColumn("n_repeat_words", F.coalesce(covered_words(spans), F.lit(0)))
        .drop("h", "placed")
        .select("id", *[F.col(c).cast("long").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct")])
    )


def fails_floor() -> Column:
    """Too few words or too much repetition, whatever the learned rules say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or not above) a threshold; ``bin`` is its rank."""

    feature: str
    above: bool
    bin: int
    threshold: float

    def on_bins(self) -> Column:
        inside = F.col(self.feature) > self.bin
        return inside if self.above else ~inside

    def on_statistics(self) -> Column:
        value = F.coalesce(F.expr(f"try_divide({FEATURES[self.feature].replace(' / ', ', ')})"), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition with the best weighted precision gain on the rows."""
    counts = rows.select("poor", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in thresholds]))
    ).groupBy("feature", "bin").agg(F.sum("poor").alias("p"), F.count("*").alias("n")).collect()
    by: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in thresholds}
    for r in counts:
        by[r["feature"]][r["bin"]] = (r["p"], r["n"])
    all_p = sum(p for p, _ in next(iter(by.values())).values())
    all_n = sum(n for _, n in next(iter(by.values())).values())
    if not 0 < all_p < all_n:
        return None
    best, found = 0.0, None
    for f, cuts in thresholds.items():
        low_p = low_n = 0
        for b, cut in enumerate(cuts):
            p, n = by[f].get(b, (0, 0))
            low_p, low_n = low_p + p, low_n + n
            for above, p, n in ((True, all_p - low_p, all_n - low_n), (False, low_p, low_n)):
                gain = p * (p / n - all_p / all_n) if n else 0
                if gain > best:
                    best, found = gain, Condition(f, above, b, cut)
    return found


def learn_rules(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                quality: str = "quality") -> list[list[Condition]]:
    """Rules for poor texts (quality 0) from labelled statistics, in order.

    Labels with a null id or quality are skipped; without labels of both kinds
    there are no rules, so nothing is rejected.
    """
    poor = labels.where(F.col(quality).isNotNull()).select(
        F.col(doc_id).alias("of"), (F.col(quality) == 0).cast("int").alias("poor"))
    ratios = statistics.join(poor, F.col("id") == F.col("of")).where(~fails_floor()).select(
        "poor", (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("prune"),
        *[F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})"), F.lit(0.0)).alias(f) for f, e in FEATURES.items()])
    ratios = saved(ratios, "labelled-statistics")
    ranks = [k / BINS for k in range(1, BINS)]
    kinds = {f: [F.col(f), F.when(F.col("poor") == 1, F.col(f)), F.when(F.col("poor") == 0, F.col(f))] for f in FEATURES}
    cuts = ratios.agg(*[
        F.flatten(F.array_compact(F.array(
            *[F.percentile_approx(v, ranks, 10_000) for v in of],
            *[F.array_compact(F.array(F.min(v), F.max(v))) for v in of[1:]]))).alias(f)
        for f, of in kinds.items()]).first()
    # Halfway between values, so that texts a little off the common value stay on its side.
    values = {f: sorted(set(cuts[f])) for f in FEATURES}
    thresholds = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}
    binned = saved(ratios.select("poor", "prune", *[
        F.size(F.filter(F.array(*map(F.lit, cut)).cast("array<double>"), lambda t: t < F.col(f))).alias(f)
        for f, cut in thresholds.items()]), "binned-statistics")
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        left = binned.where(~all_of([c.on_bins() for c in rules[-1]])) if rules else binned
        binned = left
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            condition = _best_condition(left.where("NOT prune").where(all_of([c.on_bins() for c in rule])), thresholds)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        inside = [all_of([c.on_bins() for c in rule[:k]]) for k in range(1, len(rule) + 1)]
        found = left.agg(*[
            F.struct(*[c for name, rows in (("", F.col("prune") & i), ("all_", i)) for c in (
                F.coalesce(F.sum(F.when(rows, F.col("poor"))), F.lit(0)).alias(f"{name}p"),
                F.count(F.when(rows, 1)).alias(f"{name}n"))])
            for i in inside]).first()
        value, size = max(((2 * x["p"] - x["n"]) / x["n"] if x["n"] else -1, -k) for k, x in enumerate(found))
        kept = found[-size]
        p, n = kept["p"], kept["n"]
        if 0 < n < MIN_COVERED and p == n:
            p, n = kept["all_p"], kept["all_n"]
        if n < MIN_COVERED or p < MIN_PRECISION * n:
            break
        rules.append(rule[:1 - size])
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The first rule, as text, that a row of statistics meets; else null."""
    decision = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        decision = decision.when(all_of([c.on_statistics() for c in rule]), F.lit(" and ".join(map(str, rule))))
    return decision


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          quality: str = "quality") -> DataFrame:
    """One row per document row: the text statistics, base_failed (the fixed
    floor), rejected_by (the learned rule met, or null) and kept.

    Null and empty texts have no words and fail the floor. Rows that share an
    id are judged each by its own text. Other columns are ignored.
    """
    statistics = saved(text_statistics(docs, doc_id, text), "text-statistics")
    rules = learn_rules(statistics, labels, doc_id, quality)
    return (
        statistics.withColumn("base_failed", fails_floor()).withColumn("rejected_by", verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
        .withColumnRenamed("id", doc_id)
    )
