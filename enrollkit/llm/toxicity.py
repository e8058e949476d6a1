"""Toxicity scores by a classifier that is held to ignore which group a text mentions.

A sparse logistic model over words and word beginnings. While it is fitted, identity
terms in the labelled texts are swapped for others of their kind, and any change of
the score is penalised, so that neutral mentions of a group don't count as toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.shared import stored

#: Terms of each line can replace one another.
IDENTITY_TERMS = [line.split() for line in """
women men girls boys femmes hommes frauen männer mujeres hombres
black white asian latino noir blanc schwarz weiß negro blanco
muslim christian jewish hindu buddhist atheist musulman chrétien juif muslime christen juden musulmán cristiano judío
gay lesbian straight transgender bisexual homosexual heterosexual
immigrants refugees foreigners citizens migrants immigrés ausländer inmigrantes
deaf blind disabled elderly young
""".strip().splitlines()]
STEMS = range(4, 8)
#: Letters beyond which a run also counts by the runs of three inside it, as text without spaces between words needs.
LONG_RUN = 20
#: Labelled texts that the model is fitted on at most, and words and stems that it may use.
FIT_TEXTS, FEATURES = 12_000, 2_000


def held_out(key: Column) -> Column:
    """Rows whose labels are only for evaluation: the crc32 of the key as text is divisible by 5."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def text_words(text: Column) -> Column:
    """Distinct runs of letters, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)))


def _forms(word: str) -> list[str]:
    """The word, marked by a space, its beginnings, and the runs of three letters, marked by a star, inside a long run."""
    inner = {f"*{word[i:i + 3]}" for i in range(len(word) - 2)} if len(word) > LONG_RUN else ()
    return [word + " ", *(word[:n] for n in STEMS if len(word) >= n), *inner]


class Presence:
    """Which of the known forms occur in which text."""

    def __init__(self, forms: list[str]):
        self.place = {f: i for i, f in enumerate(forms)}

    def pairs(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, form) pairs as two arrays of indices."""
        coded = words.flatten().dictionary_encode()
        hits = [[self.place[f] for f in _forms(w) if f in self.place] for w in coded.dictionary.to_pylist()]
        n = np.array([len(h) for h in hits], np.int64)
        flat, starts = np.array([x for h in hits for x in h], np.int64), np.cumsum(n) - n
        word = coded.indices.to_numpy()
        text = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
        some = n[word] > 0 if len(word) else np.zeros(0, bool)
        word, text = word[some], text[some]
        count = n[word]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        both = np.unique(np.repeat(text, count) * len(self.place) + flat[np.repeat(starts[word], count) + within]) if len(word) else np.zeros(0, np.int64)
        return both // max(len(self.place), 1), both % max(len(self.place), 1)


def fit_weights(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, sparsity: float = 3e-4, fairness: float = 10.0,
                steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset of the penalised logistic model, by accelerated proximal gradient steps.

    ``swaps`` has one row per swap: the change of the features, scaled by the root of
    its share of the texts; ``fairness`` weighs the squared change of the score.
    """
    n, k = x.shape
    w, b, at, bias, t = np.zeros(k, np.float32), 0.0, np.zeros(k, np.float32), 0.0, 1.0
    v = np.random.default_rng(0).random(k).astype(np.float32)
    for _ in range(20):
        v = x.T @ (x @ v) / n / 4 + fairness * (swaps.T @ (swaps @ v)) + v / 4
        size = float(np.linalg.norm(v))
        v /= size
    step = 1 / (1.1 * size + 0.25)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ at + bias)))
        g = x.T @ (p - y) / n + fairness * (swaps.T @ (swaps @ at))
        new = at - step * g
        new = (np.sign(new) * np.maximum(np.abs(new) - step * sparsity, 0)).astype(np.float32)
        new_b = bias - step * float((p - y).mean())
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        at, bias = new + (before - 1) / t * (new - w), new_b + (before - 1) / t * (new_b - b)
        w, b = new, new_b
    return w, b


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray, float]:
    """(forms, weights, offset) from labelled texts that aren't held out.

    Uses at most FIT_TEXTS of them, by hash order, and the FEATURES forms that differ
    most between the classes; the driver gets those texts' feature indices only.
    Without labels of both classes every score is the share of toxic labels, or 0.
    """
    marks = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(FIT_TEXTS))
    texts = stored(docs.join(marks, F.col("doc_id") == F.col("_id")).select("toxic", text_words(F.col("text")).alias("words")), "labelled-words")
    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return [], np.zeros(0, np.float32), 30.0 if toxic else -30.0
    word = F.col("w")
    inner = lambda w: F.when(F.length(w) > LONG_RUN, F.transform(
        F.sequence(F.lit(1), F.length(w) - 2), lambda i: F.concat(F.lit("*"), F.substring(w, i, 3)))).otherwise(F.array().cast("array<string>"))
    forms = F.array_distinct(F.flatten(F.transform("words", lambda w: F.concat(F.array(
        F.concat(w, F.lit(" ")), *[F.substring(w, 1, k) for k in STEMS]), inner(w)))))
    share = F.col("bad") / toxic - F.col("good") / (n - toxic)
    spread = (F.col("bad") + F.col("good") + 1) / n
    found = (texts.select("toxic", F.explode(forms).alias("w")).where(F.length(word) >= STEMS[0]).groupBy("w")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where("bad + good >= 3")
             .orderBy(F.desc(F.abs(share) / F.sqrt(spread)), "w").limit(FEATURES).collect())
    known = [r["w"] for r in found]
    presence = Presence(known)

    def indices(batches):
        for batch in batches:
            text, form = presence.pairs(batch.column("words"))
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(form))], names=["toxic", "forms"])

    rows = texts.select(F.col("toxic").cast("int").alias("toxic"), "words").mapInArrow(indices, "toxic int, forms array<long>").toArrow()
    x = np.zeros((len(rows), len(known)), np.float32)
    lists = rows["forms"].combine_chunks()
    x[np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = 1
    counts = {r["w"]: r["bad"] + r["good"] for r in found}
    swaps = []
    for group in IDENTITY_TERMS:
        vectors = {t: np.isin(known, _forms(t)).astype(np.float32) for t in group}
        for a in group:
            for b in group:
                change = vectors[b] - vectors[a]
                if change.any():
                    swaps.append(change * np.float32((counts.get(a + " ", 1) / n / len(group)) ** 0.5))
    return (known, *fit_weights(x, rows["toxic"].to_numpy().astype(np.float32), np.array(swaps or [np.zeros(len(known))], np.float32)))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic 0/1) only serve to fit. A null or empty text gets the
    score of a text without any known word. predicted is 1 from a score of 0.5.
    """
    known, weights, offset = fit_toxicity(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))
    used = np.flatnonzero(weights)
    presence, weights = Presence([known[i] for i in used]), weights[used].astype(float)

    def score(batches):
        for batch in batches:
            text, form = presence.pairs(batch.column("words"))
            total = offset + np.bincount(text, weights[form], len(batch)) if len(form) else np.full(len(batch), offset)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_words(F.col("text")).alias("words"))
            .mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
