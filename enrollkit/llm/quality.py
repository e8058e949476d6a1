"""Quality rules whose cutoffs come with a bound on false rejections.

Each rule compares one measured value of a document with a cutoff. The cutoffs of
all rules are chosen together per stratum (language) on labelled documents: a choice
is admissible only if an exact binomial test shows that its rules, taken together,
reject at most ``risk`` of the good documents. All tests of all strata and choices
share one error level by Bonferroni's correction. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.shared import GAP_CHARS, bind, stored, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Rule -> cutoffs to try. A document fails a rule if its value is above the cutoff.
RULES = {
    "symbols": (0.02, 0.05, 0.1, 0.2),
    "capitals": (0.3, 0.4, 0.5, 0.6),
    "repeated_words": (0.05, 0.1, 0.15),
    "repeated_lines": (0.25, 0.5, 0.75),
}


def _repeat_words(grams: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes.

    Sorting (hash, position) puts equal windows side by side; their positions,
    sorted again, give the covered words as a sum of steps of at most a window.
    """
    pairs = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    at = bind(pairs, lambda s: F.sort_array(F.array_distinct(F.flatten(F.filter(
        F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda x: x.isNotNull())))))
    steps = bind(at, lambda p: F.zip_with(
        p, F.slice(p, 2, F.size(p)), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(
        F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``facts`` of counts over the whole text.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines with
    a word that equal an earlier line); n_repeat_words (words in five-word windows
    found twice or more in the text, the first included); n_lines (lines with a
    word); n_capitals. A null text counts as empty, so all counts are 0. An
    existing column ``facts`` is replaced. Windows are compared by 64-bit hashes.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    gap_free = F.translate(t, GAP_CHARS, "")
    lines = F.filter(F.split(t, "\n"), lambda x: F.translate(x, GAP_CHARS, "") != "")
    n = F.size("_words")
    grams = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(WINDOW)])
    )).otherwise(F.array().cast("array<bigint>"))
    kept = [c for c in docs.columns if c != "facts"]
    return (
        docs.select(*kept, words(t).alias("_words"), lines.alias("_lines"), F.length(gap_free).alias("_chars"),
                    (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).alias("_symbols"),
                    F.regexp_count(t, F.lit(r"\p{Lu}")).alias("_capitals"))
        .select(*kept, n.alias("_n"), F.size("_lines").alias("_n_lines"), "_chars", "_symbols", "_capitals",
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("_dup"), grams.alias("_grams"))
        .select(*kept, F.struct(
            F.col("_n").cast("long").alias("n_words"), F.col("_chars").cast("long").alias("word_chars"),
            F.col("_symbols").cast("long").alias("n_symbols"), F.col("_dup").cast("long").alias("n_dup_lines"),
            _repeat_words(F.col("_grams")).alias("n_repeat_words"), F.col("_n_lines").cast("long").alias("n_lines"),
            F.col("_capitals").cast("long").alias("n_capitals")).alias("facts"))
    )


def base_failed(facts: Column = None) -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    f = F.col("facts") if facts is None else facts
    return (f["n_words"] < 10) | (100 * f["n_repeat_words"] > 20 * f["n_words"])


def _values() -> dict[str, Column]:
    f = F.col("facts")
    chars = F.greatest(f["word_chars"], F.lit(1))
    return {
        "symbols": f["n_symbols"] / chars,
        "capitals": f["n_capitals"] / chars,
        "repeated_words": f["n_repeat_words"] / F.greatest(f["n_words"], F.lit(1)),
        "repeated_lines": f["n_dup_lines"] / F.greatest(f["n_lines"], F.lit(1)),
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from logarithms."""
    odds = math.log(p / (1 - p))
    first = n * F.lit(math.log1p(-p))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), k), F.struct(first.alias("t"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct(
            F.when(i == 0, a["t"]).otherwise(a["t"] + F.log((n - i + 1) / F.greatest(i, F.lit(1))) + odds).alias("t"),
            (a["sum"] + F.exp(F.when(i == 0, a["t"]).otherwise(
                a["t"] + F.log((n - i + 1) / F.greatest(i, F.lit(1))) + odds))).alias("sum")),
        lambda a: a["sum"])


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
                label: str = "quality", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row (stratum, rule, cutoff, good, good_rejected, bad_rejected) per rule that is used.

    ``labels`` has ``label`` 1 for good and 0 for bad documents; other values and
    unmatched keys are ignored, and a repeated key counts once (its best label).
    With probability 1 - ``error`` the returned cutoffs of a stratum together reject no
    more than ``risk`` of its good documents. Among admissible choices that one wins
    which rejects most bad documents beyond the good ones it costs, then the one with
    fewest and highest cutoffs, so no rule is used that adds nothing. The counts are
    those of the whole choice. A stratum with too few labels gets no row, so nothing
    there is rejected by these rules; each stratum returned has at least
    ln(1/error)/risk labelled documents, which bounds the table. A null stratum counts
    as ''.
    """
    marks = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key"))
             .agg(F.max(label).alias("_good")))
    # How many of its cutoffs a value exceeds; a choice is the number that rejects, one more than there are for an unused rule.
    levels = [sum((value > c).cast("int") for c in RULES[rule]).alias(rule) for rule, value in _values().items()]
    cells = (
        measured.where(~base_failed())
        .select(F.col(key).alias("_key"), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), *levels)
        .join(marks, "_key").groupBy("stratum", *RULES)
        .agg(F.sum("_good").cast("long").alias("_good"), F.count_if(F.col("_good") == 0).alias("_bad")))
    chosen, rejected = cells, F.lit(False)
    for rule, cuts in RULES.items():
        chosen = chosen.withColumn(f"_{rule}", F.explode(F.sequence(F.lit(1), F.lit(len(cuts) + 1))))
        rejected = rejected | (F.col(rule) >= F.col(f"_{rule}"))
    picks = [f"_{rule}" for rule in RULES]
    seen = stored(chosen.groupBy("stratum", *picks).agg(
        F.sum("_good").alias("good"), F.sum(F.when(rejected, F.col("_good")).otherwise(0)).alias("good_rejected"),
        F.sum(F.when(rejected, F.col("_bad")).otherwise(0)).alias("bad_rejected")), "choice-counts")
    tests = seen.select("stratum").distinct().count() * math.prod(len(c) + 1 for c in RULES.values())
    safe = (F.col("good_rejected") < F.col("good") * risk) & (
        binomial_tail(F.col("good_rejected"), F.col("good"), risk) <= error / max(tests, 1))
    gain = (F.col("bad_rejected") - F.col("good_rejected")).alias("gain")
    unused = sum((F.col(f"_{r}") > len(c)).cast("int") for r, c in RULES.items()).alias("unused")
    best = F.max(F.struct(gain, unused, *picks, "good", "good_rejected", "bad_rejected")).alias("b")
    used = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.get(F.array(*map(F.lit, cuts)), F.col(f"b._{rule}") - 1).alias("cutoff"))
                               for rule, cuts in RULES.items()])).alias("u")
    return (seen.where(safe & (gain > 0)).groupBy("stratum").agg(best).select("stratum", "b", used).where("u.cutoff IS NOT NULL")
            .select("stratum", "u.rule", "u.cutoff", "b.good", "b.good_rejected", "b.bad_rejected"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``kept`` is false if the base rule fails or a value is above its stratum's
    cutoff. The cutoffs (a few rows per well-labelled stratum) become literals of
    the plan, so the documents are neither joined nor shuffled.
    """
    failed, values = base_failed(), _values()
    by_rule: dict[str, dict[str, float]] = {}
    for r in cutoffs.select("stratum", "rule", "cutoff").collect():
        by_rule.setdefault(r["rule"], {})[r["stratum"]] = r["cutoff"]
    above = F.lit(False)
    for rule, chosen in sorted(by_rule.items()):
        table = F.create_map(*[F.lit(x) for pair in sorted(chosen.items()) for x in pair])
        above = above | F.coalesce(values[rule] > table[F.coalesce(F.col(stratum), F.lit(""))], F.lit(False))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & ~above})


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per document; the texts are read and measured once."""
    measured = stored(measure(docs.select("doc_id", "lang", "text")).drop("text"), "quality-facts")
    judged = judge(measured, fit_cutoffs(measured, labels))
    return judged.select("doc_id", "facts.n_words", "facts.word_chars", "facts.n_symbols", "facts.n_dup_lines",
                         "facts.n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass. Rows that share a doc_id stay only if all of them pass."""
    measured = stored(measure(docs.select("doc_id", "lang", "text")).drop("text"), "quality-facts")
    failed = stored(judge(measured, fit_cutoffs(measured, labels)).where("NOT kept").select(F.col("doc_id").alias("_failed")), "rejected")
    return docs.join(failed, docs["doc_id"].eqNullSafe(failed["_failed"]), "left_anti")
