"""Mixing sources to target weights by a minimum-cost flow.

A document may belong to several sources. Documents with the same memberships form
one pattern; a flow routes the patterns' words to the sources' quotas. Taking a
pattern's words again costs more each time, so repeats are spread before they pile
up. Documents are then picked along a seeded order, without those larger than what is
missing, until each pattern's share is met.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.shared import small_table, stored

WEIGHTS = (5, 2, 1)
#: Places of the seeded order, and the steps in which their words are first added up.
PLACES = 1 << 48
STEP = "shiftright(at, 35)"


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> dict[str | None, float]:
    """Words wanted of each source: all sizes shared by weight, at most ``most`` times a source's own.

    Sources take the weights in turn by code point, null last. What exceeds a
    source's limit is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = float(sum(sizes.values())), set(order), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = [s for s in order if s in free and share * weight[s] > most * sizes[s]]
        if not full:
            return out | {s: share * weight[s] for s in free}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
            free.remove(s)
    return out


def route(patterns: dict[tuple, int], quotas: dict[str | None, int], most: int = 3) -> dict[tuple, int]:
    """Words to take of each pattern so that quotas are met as far as possible at least cost.

    The k-th repeat of a word costs k, so a path's cost is that of the repeat at
    which it enters. Opening the repeats one after another and finding augmenting
    paths for each gives the minimum-cost flow.
    """
    want, flow, taken = dict(quotas), defaultdict(int), dict.fromkeys(patterns, 0)
    users = defaultdict(list)
    for p in patterns:
        for s in p:
            users[s].append(p)

    def move(path: list, n: int) -> None:
        for k in range(0, len(path) - 1, 2):
            flow[path[k], path[k + 1]] += n
            if k:
                flow[path[k], path[k - 1]] -= n

    for _ in range(most):
        room = dict(patterns)
        for p in patterns:
            for s in p:
                n = min(room[p], want[s])
                flow[p, s] += n
                room[p] -= n
                want[s] -= n
        while True:
            came = {("p", p): None for p in patterns if room[p]}
            queue, end = list(came), None
            for node in queue:
                kind, x = node
                if kind == "s" and want[x]:
                    end = node
                    break
                near = [("s", s) for s in x] if kind == "p" else [("p", p) for p in users[x] if flow[p, x]]
                for y in near:
                    if y not in came:
                        came[y] = node
                        queue.append(y)
            if end is None:
                break
            path, node = [], end
            while node:
                path.append(node[1])
                node = came[node]
            path.reverse()
            n = min([room[path[0]], want[path[-1]], *(flow[path[k], path[k - 1]] for k in range(2, len(path), 2))])
            move(path, n)
            room[path[0]] -= n
            want[path[-1]] -= n
        for p in patterns:
            taken[p] += patterns[p] - room[p]
    return taken


def _longs(*names: str) -> pa.Schema:
    return pa.schema([("pattern", pa.string()), *[(n, pa.int64()) for n in names]])


PLAN = pa.schema([("pattern", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()), ("whole", pa.int64()), ("blank", pa.int64()),
                  ("stretches", pa.list_(pa.struct([(n, pa.int64()) for n in ("after", "until", "limit")])))])


def cuts(sized: DataFrame, rest: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """The stretches (after, until, limit) of the seeded order that give each pattern its ``rest`` of words.

    ``sized`` has (pattern, size, at). A document is taken if it lies between the ends
    of a stretch and has at most ``limit`` words. A stretch ends at the first document
    that no longer fits. The next begins behind it, for documents no larger than what
    is missing, until none is left: a pattern misses its rest by less than the smallest
    document behind its last stretch. The driver gets one row per pattern and stretch.
    """
    spark, out = sized.sparkSession, {p: [] for p in rest}
    unmet = {p: (-1, n) for p, n in rest.items() if n}
    while unmet:
        state = small_table(spark, [(p, *x) for p, x in unmet.items()], _longs("after", "missing"))
        fits = sized.join(F.broadcast(state), "pattern").where("at > after AND size > 0 AND size <= missing").withColumn("step", F.expr(STEP))
        ends = (fits.groupBy("pattern", "missing", "step").agg(F.sum("size").alias("words"))
                .selectExpr("*", "sum(words) OVER (PARTITION BY pattern ORDER BY step) AS upto")
                .groupBy("pattern").agg(F.max("upto").alias("all"), F.min(F.when(
                    F.col("upto") > F.col("missing"), F.struct("step", (F.col("upto") - F.col("words")).alias("before")))).alias("end"))).collect()
        over = [(r["pattern"], *r["end"]) for r in ends if r["end"]]
        exact = {} if not over else {r["pattern"]: r["end"] for r in (
            fits.join(F.broadcast(small_table(spark, over, _longs("step", "before"))), ["pattern", "step"])
            .groupBy("pattern", "missing", "before", "at").agg(F.sum("size").alias("words"))
            .selectExpr("*", "before + sum(words) OVER (PARTITION BY pattern ORDER BY at) AS upto").where("upto > missing")
            .groupBy("pattern").agg(F.min(F.struct("at", (F.col("upto") - F.col("words")).alias("got"))).alias("end"))).collect()}
        for r in ends:
            after, missing = unmet[r["pattern"]]
            until, got = exact.get(r["pattern"], (PLACES, r["all"]))
            out[r["pattern"]].append((after, until, missing))
            unmet[r["pattern"]] = (until, missing - got)
        found = {r["pattern"] for r in ends}
        unmet = {p: x for p, x in unmet.items() if p in found and x[0] < PLACES and x[1]}
    return out


def placed(sources: Column, seed: int) -> dict[str, Column]:
    """Pattern, words and place in the seeded order of a document; one without doc_id is placed by its text."""
    return {
        "pattern": F.to_json(F.array_sort(F.array_distinct(sources))),
        "size": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "at": F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text"), F.lit(seed)), 16)}


def plan_mix(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(pattern, source_size, target, whole, blank, stretches) for ``sized`` (pattern, size, at)."""
    found = {r["pattern"]: r["words"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    members = {p: tuple(json.loads(p)) for p in found}
    sizes: dict[str | None, int] = defaultdict(int)
    for p, n in found.items():
        for s in members[p]:
            sizes[s] += n
    targets = source_targets(sizes, weights, most)
    taken = route({members[p]: n for p, n in found.items()}, {s: round(t) for s, t in targets.items()}, most)
    whole, rest = ({p: f(taken[members[p]], max(n, 1)) for p, n in found.items()} for f in (int.__floordiv__, int.__mod__))
    stretches = cuts(sized, rest)
    rows = [(p, sum(sizes[s] for s in members[p]), float(sum(targets[s] for s in members[p])), whole[p],
             PLACES * rest[p] // max(n, 1), stretches[p]) for p, n in found.items()]
    return small_table(sized.sparkSession, rows, PLAN)


def copies(size: str = "size", at: str = "at") -> Column:
    """How often the mix takes a document joined with its plan. Of those without words, the same share as of the words."""
    plan = F.col("_plan")
    more = F.exists(plan["stretches"], lambda s: (F.col(at) > s["after"]) & (F.col(at) < s["until"]) & (F.col(size) <= s["limit"]))
    return plan["whole"] + F.when(F.col(size) == 0, F.col(at) < plan["blank"]).otherwise(more).cast("int")


def mixed(docs: DataFrame, sources: Column, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every row of ``docs`` (doc_id, text).

    ``sources`` is the array of sources that a document belongs to (null is a source
    of its own). size: words of the text, 0 if null. source_size and target: words
    that its sources hold and should give, added up. copies: how often the mix takes
    the document, 0 to ``most``. The same rows and seed give the same mix. The driver
    gets rows per pattern of memberships, never documents.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[c.alias(n) for n, c in placed(sources, seed).items()]), "sizes")
    plan = plan_mix(sized, weights, most).select("pattern", F.struct("*").alias("_plan"))
    return sized.join(F.broadcast(plan), "pattern").select(
        "doc_id", "size", "_plan.source_size", "_plan.target", copies().alias("copies"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix of documents with one source each; ``taken`` counts words, repeats included."""
    return mixed(docs, F.array("source"), seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as often as the mix takes them: dropped, once or repeated. Rows alike in doc_id and text are taken equally often."""
    facts = placed(F.array("source"), seed)
    plan = plan_mix(stored(docs.select(*[c.alias(n) for n, c in facts.items()]), "sizes"), WEIGHTS, 3)
    return (docs.withColumns({f"_{n}": c for n, c in facts.items()})
            .join(F.broadcast(plan.select(F.col("pattern").alias("_pattern"), F.struct("*").alias("_plan"))), "_pattern")
            .withColumn("_copies", copies("_size", "_at").cast("int")).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns]))
