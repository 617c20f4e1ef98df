"""Quality rules as a decision list learned from labelled documents.

Sequential covering finds one rule after another: a conjunction of thresholds
on text statistics is grown on part of the labelled documents, pruned on the
rest, and the documents it covers are set aside. The list becomes one
conditional Spark expression. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.words import SPARK_WORD, saved
from sparkprep.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Rules need this share of low-quality documents among those they cover, and so many of them, where they are pruned.
LEAST_PRECISION = 0.9
LEAST_COVERED = 5
MOST_RULES = 8
MOST_CONDITIONS = 4
THRESHOLDS = 24

#: Statistics that rules may use, from the columns of ``text_statistics``.
FEATURES = {
    "n_words": "double(n_words)",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
    "capitals_per_word": "n_capitals / n_words",
    "digits_per_word": "n_digits / n_words",
    "marks_per_word": "n_marks / n_words",
}


def _fixed(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once for a row, not again wherever a lambda reads them."""
    held = F.explode(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))).alias("held")
    return df.select("*", held).select(*df.columns, *(F.col("held").getField(n).alias(n) for n in columns))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each text that quality rules rest on.

    ``docs`` has doc_id and text. Returns doc_id and, as long: n_words;
    word_chars (code points in words); n_symbols (characters of ``#*$%&|<>``);
    n_lines and n_dup_lines (lines with a word, and those equal to an earlier
    one); n_repeat_words (words in runs of three that occur more than once);
    n_distinct_words; n_capitals, n_digits and n_marks (characters of ``!?``).
    Null and empty texts have zeros. Every row is returned; other columns are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.regexp_extract_all("text", F.lit(SPARK_WORD), F.lit(0))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(SPARK_WORD))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    split = _fixed(texts, words=words, lines=lines)
    runs = F.greatest(F.size("words") - 2, F.lit(0))
    triples = F.arrays_zip(*(F.slice("words", n, runs).alias(f"w{n}") for n in (1, 2, 3)))
    counted = _fixed(split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"), count(r"\p{Lu}").alias("n_capitals"),
        count(r"[0-9]").alias("n_digits"), count(r"[!?]").alias("n_marks"), triples.alias("triples")),
        hashed=F.sort_array(F.transform("triples", lambda x, i: F.struct(F.xxhash64(x["w1"], x["w2"], x["w3"]).alias("h"), i.alias("at")))))
    same = lambda x, i: (F.coalesce(F.get("hashed", i - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get("hashed", i + 1)["h"] == x["h"], F.lit(False)))
    again = _fixed(counted.drop("triples"), places=F.sort_array(F.transform(F.filter("hashed", same), lambda x: x["at"])))
    covered = F.transform("places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - x, F.lit(3))))
    return again.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)).drop("hashed", "places")


@dataclass(frozen=True)
class Condition:
    """A statistic at or below a threshold, or above it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _all(conditions: list[Condition]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def _best_condition(rows: DataFrame, rule: list[Condition], cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the highest information gain on the rows that a rule covers."""
    level = lambda f: F.aggregate(F.array(*map(F.lit, cuts[f])), F.lit(0), lambda a, x: a + (F.col(f) > x).cast("int"))
    levels = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), level(f).alias("level")) for f in cuts if cuts[f])))
    counts = rows.where(_all(rule)).select(levels.alias("x"), "bad").groupBy("x.feature", "x.level").agg(
        F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    best, found = 1e-9, None
    for feature in cuts:
        own = {r.level: (r.bad, r.n) for r in counts if r.feature == feature}
        bad, n = (sum(x[i] for x in own.values()) for i in (0, 1))
        below = [0, 0]
        for level, cut in enumerate(cuts[feature]):
            below = [a + b for a, b in zip(below, own.get(level, (0, 0)))]
            for above, (p, m) in ((False, below), (True, (bad - below[0], n - below[1]))):
                if p and 0 < m < n:
                    gain = p * (math.log2(p / m) - math.log2(bad / n))
                    if gain > best:
                        best, found = gain, Condition(feature, above, cut)
    return found


def _with_margins(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The rule with each threshold halfway between the values on its two sides."""
    sides = rows.agg(*(f(F.when(test, F.col(c.feature))).alias(f"{n}{side}") for n, c in enumerate(rule)
                       for side, f, test in (("low", F.max, F.col(c.feature) <= c.threshold),
                                             ("high", F.min, F.col(c.feature) > c.threshold)))).first()
    middle = lambda n, c: c.threshold if None in (sides[f"{n}low"], sides[f"{n}high"]) else (sides[f"{n}low"] + sides[f"{n}high"]) / 2
    return [Condition(c.feature, c.above, middle(n, c)) for n, c in enumerate(rule)]


def learned_rules(rows: DataFrame) -> list[list[Condition]]:
    """A decision list for labelled rows with the columns of FEATURES, bad (0 or 1) and prune (boolean).

    Each rule rejects what it covers. A rule is grown by information gain and
    cut back to the beginning that does best on the rows kept for pruning; the
    list ends with the first rule that falls short there. Three conditions at
    most and few thresholds for each statistic keep rules readable. Only
    counts come back from Spark: one job for each condition.
    """
    names = list(FEATURES)
    steps = [(n + 1) / (THRESHOLDS + 1) for n in range(THRESHOLDS)]
    found = rows.where("bad = 1").agg(*(F.percentile_approx(f, steps, 1000).alias(f) for f in names)).first()
    usual = rows.where("bad = 0").agg(*(F.percentile_approx(f, steps, 1000).alias(f) for f in names)).first()
    cuts = {f: sorted({float(x) for x in (found[f] or []) + (usual[f] or [])}) for f in names}
    if not (found[names[0]] and usual[names[0]]):
        return []
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES:
        grow, rule = rows.where("not prune"), []
        while len(rule) < MOST_CONDITIONS and (more := _best_condition(grow, rule, cuts)):
            rule.append(more)
        if not rule:
            break
        rule = _with_margins(rows, rule)
        begins = [_all(rule[:n + 1]).cast("int") for n in range(len(rule))]
        tried = rows.where("prune").agg(*(F.sum(b * F.col("bad")).alias(f"bad{n}") for n, b in enumerate(begins)),
                                        *(F.sum(b).alias(f"n{n}") for n, b in enumerate(begins))).first()
        worth = [(2 * (tried[f"bad{n}"] or 0) - (tried[f"n{n}"] or 0)) / max(1, tried[f"n{n}"] or 0) for n in range(len(rule))]
        kept = max(range(len(rule)), key=lambda n: (round(worth[n], 2), -n))
        bad, n = tried[f"bad{kept}"] or 0, tried[f"n{kept}"] or 0
        if n < LEAST_COVERED or bad < LEAST_PRECISION * n:
            break
        rules.append(rule[:kept + 1])
        rows = rows.where(~_all(rules[-1]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as a column: the number of the first rule that rejects a row, or null."""
    out = F.when(F.lit(False), F.lit(0))
    for n, rule in enumerate(rules, 1):
        out = out.when(_all(rule), F.lit(n))
    return out


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document with its statistics and whether it is kept.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 for low; null
    is ignored, and a doc_id labelled twice is low if either says so). Returns
    the columns of ``text_statistics``, base_failed (under ``LEAST_WORDS``
    words, or more than half of them in repeated runs), rule (the learned rule
    that rejects the document, or null) and kept. Without labels of both kinds
    no rule is learned. Every row is returned.
    """
    counts = saved(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    with_features = counts.select("*", *(F.expr(f"if(base_failed, 0D, {e})").alias(f if f != "n_words" else "words")
                                         for f, e in FEATURES.items()))
    quality = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).cast("int").alias("bad"))
    rows = saved(with_features.where("not base_failed").join(quality, "doc_id").select(
        "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune"), "words",
        *(f for f in FEATURES if f != "n_words")).withColumnRenamed("words", "n_words"), "labelled-statistics")
    rule = verdict(learned_rules(rows))
    return (with_features.drop("words").withColumn("rule", F.when(~F.col("base_failed"), rule))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
            .select(*counts.columns, "rule", "kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document of a folder, and whether quality rules keep it."""
    return judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
