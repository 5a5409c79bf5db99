"""Text quality by weak supervision: rules vote, and a model of their accuracy weighs the votes.

Each rule says good, bad or nothing about a text.  Nobody labels texts: from how
the rules agree over the whole corpus, expectation-maximisation estimates how
often each one is right, and a text's quality is the posterior probability that
it is good given its votes.  One doubtful rule then cannot reject a text alone.
Everything is built from column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.llm.components import stored
from tidepool.llm.words import WHITE_SPACE, without_space, words_of
from tidepool.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
PLAIN_WORD = r"^[\p{L}\p{M}'’-]+[.,;:!?]*$"
STEPS = 25
# Before any evidence: most texts are good, a rule is right about nine in ten of them and finds half of the bad ones.
# The prior weighs as much as this share of the corpus.
PRIOR_GOOD, PRIOR_ACCURACY, PRIOR_WEIGHT = 0.8, (0.9, 0.5), 0.02


def _vote(good: str, bad: str) -> str:
    return f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END"


# What each rule calls good and bad; between the two it abstains.
RULES: dict[str, str] = {
    "length": _vote("n_words >= 80", "n_words < 30"),
    "word_length": _vote("word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars < 2 * n_words OR word_chars > 14 * n_words"),
    "plain_words": _vote("10 * n_plain_words >= 8 * n_words", "10 * n_plain_words < 6 * n_words"),
    "symbols": _vote("50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "repeated_lines": _vote("n_dup_lines = 0", "10 * n_dup_lines > 3 * n_lines"),
    "repeated_phrases": _vote("10 * n_repeat_words <= n_words", "10 * n_repeat_words > 3 * n_words"),
    "sentences": _vote("n_stops > 0 AND n_words <= 60 * n_stops", "n_stops = 0 OR n_words > 200 * n_stops"),
}


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of each text; all 0 for null.

    ``n_plain_words`` counts words of letters with at most punctuation after them,
    ``n_repeat_words`` those that lie in a three-word window found twice or more in
    the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), words_of(text).alias("words"),
                       F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "").alias("lines"),
                       F.length(without_space(text)).cast("long").alias("word_chars"),
                       (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                       (F.length(text) - F.length(F.translate(text, ".!?", ""))).cast("long").alias("n_stops"))
    rows = rows.select("id", "word_chars", "n_symbols", "n_stops", F.size("words").cast("long").alias("n_words"),
                       F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.size(F.filter("words", lambda w: w.rlike(PLAIN_WORD))).cast("long").alias("n_plain_words"),
                       F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.greatest(F.size("hashes") - 2, F.lit(0))
    triples = F.arrays_zip(*(F.slice("hashes", at, windows) for at in (1, 2, 3)))
    # Windows in the order of their content: equal ones are neighbours.
    rows = rows.withColumn("windows", F.sort_array(F.transform(
        triples, lambda t, i: F.struct(F.xxhash64(t["0"], t["1"], t["2"]).alias("content"), i.alias("at"))))).drop("hashes")
    pairs = F.greatest(F.size("windows") - 1, F.lit(0))
    repeats = F.zip_with(F.slice("windows", 1, pairs), F.slice("windows", 2, pairs),
                         lambda a, b: F.when(a["content"] == b["content"], F.array(a["at"], b["at"])))
    rows = rows.withColumn("at", F.sort_array(F.flatten(F.filter(repeats, lambda r: r.isNotNull())))).drop("windows")
    steps = F.greatest(F.size("at") - 1, F.lit(0))
    covered = F.aggregate(F.zip_with(F.slice("at", 1, steps), F.slice("at", 2, steps), lambda a, b: F.least(b - a, F.lit(3))),
                          F.lit(3), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.when(F.size("at") > 0, covered).otherwise(0).cast("long")).drop("at")


Accuracies = Mapping[str, tuple[float, float]]


def _log_odds(good: float, right: Accuracies) -> Column:
    """Log odds that a text is good, from its votes and the rules' accuracies on good and on bad texts."""
    def weight(rule: str) -> Column:
        on_good, on_bad = right[rule]
        return (F.when(F.col(rule) > 0, math.log(on_good / (1 - on_bad)))
                .when(F.col(rule) < 0, math.log((1 - on_good) / on_bad)).otherwise(0.0))

    return reduce(add, map(weight, right), F.lit(math.log(good / (1 - good))))


def rule_accuracies(votes: DataFrame, rules: list[str]) -> tuple[float, Accuracies]:
    """The share of good texts, and how often each rule that votes is right on good and on bad texts.

    Expectation-maximisation over the counts of different vote patterns, 3 to the
    number of rules at most.  A rule never counts against its own vote, so that
    "good" keeps its meaning.
    """
    patterns = votes.groupBy(*rules).agg(F.count("*").alias("n"))
    patterns = stored(patterns.coalesce(1), fresh_work_dir(votes.sparkSession, "vote-patterns"), "patterns").cache()
    good, right = PRIOR_GOOD, dict.fromkeys(rules, PRIOR_ACCURACY)
    for _ in range(STEPS):
        p, n = F.col("p"), F.col("n")
        sums = patterns.withColumn("p", 1 / (1 + F.exp(-_log_odds(good, right)))).agg(
            F.sum("n").alias("n"), F.sum(n * p).alias("good"),
            *(F.sum(n * F.when(F.col(r) == vote, share).otherwise(0)).alias(f"{r}_{vote}_{name}")
              for r in rules for vote in (1, -1) for name, share in (("good", p), ("bad", 1 - p)))).first()
        total = sums["n"] or 0
        prior = PRIOR_WEIGHT * total + 1
        before, good = good, ((sums["good"] or 0) + PRIOR_GOOD * prior) / (total + prior)

        def accuracy(rule: str, kind: str, vote: int, expected: float, sums=sums, prior=prior) -> float:
            own, other = (sums[f"{rule}_{v}_{kind}"] or 0 for v in (vote, -vote))
            return min(0.995, (own + expected * prior) / (own + other + prior))

        right = {r: (on_good := accuracy(r, "good", 1, PRIOR_ACCURACY[0]),
                     max(1.001 - on_good, accuracy(r, "bad", -1, PRIOR_ACCURACY[1]))) for r in rules}
        if abs(good - before) < 1e-5:
            break
    patterns.unpersist()
    return good, right


def text_quality(docs: DataFrame, rules: Mapping[str, str] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row a document: its id, the counts of ``text_features`` and ``quality``, the probability that it is good.

    ``rules`` are SQL expressions over these counts that give 1 for good, -1 for bad and 0
    for no opinion.  A null or empty text has counts of 0 and is judged by them.
    Repeated rows are kept; other columns are not read.
    """
    rules = RULES if rules is None else rules
    features = text_features(docs, id_col, text_col)
    voted = features.select("*", *(F.expr(vote).alias(f"rule_{name}") for name, vote in rules.items()))
    voted = stored(voted, fresh_work_dir(docs.sparkSession, "text-quality"), "votes")
    names = [f"rule_{name}" for name in rules]
    good, right = rule_accuracies(voted, names)
    return (voted.withColumn("quality", 1 / (1 + F.exp(-_log_odds(good, right)))).drop(*names)
            .withColumnRenamed("id", id_col))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document: too short or repetitive texts fail outright, the rest by its quality."""
    found = text_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
