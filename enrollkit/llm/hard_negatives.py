"""Hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

A multiway tree of split points, fitted on a bounded sample, holds every row in one of
its leaves. Anchors visit only the leaves whose distance ranges meet their window of
scores, and are compared there with every row, so nothing inside the window is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.llm.range_tree import RangeTree
from enrollkit.llm.shared import stored

#: Numbers in the sample that the tree is fitted on, and rows and anchors that one task compares on average at most.
SAMPLE_VALUES, TILE_ROWS, TILE_ANCHORS = 1_000_000, 4000, 1000
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _grid(column: pa.ListArray, scale: float, width: int) -> np.ndarray:
    """Components as whole numbers: floor(scale * x), shorter vectors filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _best(groups: tuple[np.ndarray, ...], score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` entries of each group, higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, *groups))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    starts = np.flatnonzero(new)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < count]


class _Search:
    """Compares anchors with all rows that their windows can reach."""

    def __init__(self, rows: DataFrame, scale: float):
        self.rows, self.scale = rows, scale
        self.n, self.width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(max(1, SAMPLE_VALUES // max(self.width, 1))).toArrow().combine_chunks()
        self.known = [sample[c].to_numpy() for c in ("id", "label")]
        self.known.append(_grid(sample["vector"].combine_chunks(), scale, self.width))
        self.tree = RangeTree(self.known[2], TILE_ROWS / max(self.n, 1))
        self._measure()

    def _measure(self) -> None:
        """Takes the distance ranges and leaf sizes from all rows; tasks send one line for each pair of siblings."""
        tree, scale, width = self.tree, self.scale, self.width

        def measure(batches):
            for batch in batches:
                vectors = _grid(batch.column("vector"), scale, width)
                leaf, ranges = tree.measure(vectors)
                square = (vectors * vectors).sum(1)
                lines = [(*key, *ends, 0) for key, ends in ranges.items()]
                lines += [(-1, int(k), 0, square[leaf == k].min(), square[leaf == k].max(), int((leaf == k).sum())) for k in np.unique(leaf)]
                if lines:
                    yield pa.RecordBatch.from_pydict(dict(zip(("node", "i", "j", "low", "high", "n"), map(list, zip(*lines)))))

        self.sizes = np.zeros(tree.leaves, np.int64)
        found = (self.rows.select("vector").mapInArrow(measure, "node long, i long, j long, low double, high double, n long")
                 .groupBy("node", "i", "j").agg(F.min("low"), F.max("high"), F.sum("n")))
        for node, i, j, low, high, n in found.collect():
            if node < 0:
                tree.squares = np.array([min(tree.squares[0], low), max(tree.squares[1], high)])
                self.sizes[i] = n
            else:
                tree.widen(node, i, j, low, high)

    def run(self, anchors: DataFrame, window, compare) -> DataFrame:
        """What ``compare`` finds for ``anchors`` in tiles of rows; ``window`` gives a batch's least and largest scores of interest."""
        tree, scale, width = self.tree, self.scale, self.width
        parts = np.maximum(-(-self.sizes // TILE_ROWS), 1)
        turns = max(1, -(-anchors.count() // TILE_ANCHORS))

        def place(batches):
            for batch in batches:
                leaf = tree.measure(_grid(batch.column("vector"), scale, width))[0]
                part = batch.column("id").to_numpy() // 7 % parts[leaf] if len(batch) else leaf
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(part)], names=[*batch.schema.names, "leaf", "part"])

        def visit(batches):
            for batch in batches:
                vectors = _grid(batch.column("vector"), scale, width)
                query, leaf = tree.reach(vectors, *window(batch, vectors))
                times = parts[leaf]
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                out = batch.take(pa.array(np.repeat(query, times)))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(np.repeat(leaf, times)), pa.array(part)], names=[*out.schema.names, "leaf", "part"])

        def tile(table: pa.Table) -> pa.Table:
            is_anchor = table["positives"].is_valid().combine_chunks()
            own, others = table.filter(is_anchor), table.filter(pc.invert(is_anchor))
            if not len(own) or not len(others):
                return pa.table({c.split()[0]: pa.array([], pa.int64()) for c in FOUND.split(", ")})
            a, b = (_grid(t["vector"].combine_chunks(), scale, width) for t in (own, others))
            return compare(own, others, a @ b.T)

        fields = "id long, label long, vector array<float>, positives array<struct<id:long,score:long>>"
        cells = f"{fields}, leaf long, part long"
        rows = self.rows.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
        placed = rows.mapInArrow(place, cells).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        visits = anchors.mapInArrow(visit, cells).withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"))
        return placed.union(visits).groupBy("leaf", "part", "turn").applyInArrow(tile, FOUND)


def _first(found: DataFrame, count: int, *groups: str) -> DataFrame:
    """``found`` with its rank, up to ``count`` in each group."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, floor_percent: int = 80,
                   scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, embedding, label).

    Components become floor(scale * x), and a score is the inner product of two such
    vectors, exact up to 2**53. The positives of an anchor, a row for which the column
    ``anchors`` holds, are the ``positives`` other rows of its label with the highest
    scores. For each, the ``negatives`` rows of other labels that score highest between
    ``floor_percent`` of the positive's score and all of it are returned. Smaller ids
    come first among equal scores.

    Rows without id, label or vector, or with a null, infinite or NaN component take no
    part. Shorter vectors count as filled up with zeros. Of rows that share an id only
    the least by label and vector counts.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken
    whole = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = stored(vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(whole).alias("row"))
                  .select("id", "row.*"), "distinct-vectors")
    search = _Search(rows.drop("anchor"), scale)
    known_ids, known_labels, known = search.known
    asked = rows.where("anchor").drop("anchor").withColumn("positives", F.array().cast("array<struct<id:long,score:long>>"))

    def nearest(batch, own):
        """The sampled rows already bound the score of the last positive from below."""
        score = own @ known.T
        ids, labels = (batch.column(c).to_numpy()[:, None] for c in ("id", "label"))
        score[(labels != known_labels) | (ids == known_ids)] = -np.inf
        enough = score.shape[1] >= positives
        least = -np.partition(-score, positives - 1, axis=1)[:, positives - 1] if enough and len(score) else np.full(len(score), -np.inf)
        return least, np.full(len(score), np.inf)

    def alike(own, others, score):
        ids, other = own["id"].to_numpy(), others["id"].to_numpy()
        i, j = np.nonzero((own["label"].to_numpy()[:, None] == others["label"].to_numpy()) & (ids[:, None] != other))
        keep = _best((i,), score[i, j], other[j], positives)
        i, j = i[keep], j[keep]
        return pa.table({"anchor_id": ids[i], "positive_id": other[j], "positive_score": score[i, j].astype(np.int64), "id": other[j], "score": score[i, j].astype(np.int64)})

    chosen = _first(search.run(asked, nearest, alike), positives, "anchor_id")
    pairs = stored(chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    asked = rows.where("anchor").join(pairs, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "positives")

    def positive_scores(batch):
        lists = batch["positives"].combine_chunks() if isinstance(batch, pa.Table) else batch.column("positives")
        sizes = np.diff(lists.offsets.to_numpy())
        ids, scores = (lists.flatten().field(k).to_numpy() for k in (0, 1))
        return np.repeat(np.arange(len(sizes)), sizes), ids, scores

    def window(batch, own):
        row, _, score = positive_scores(batch)
        least, most = np.full(len(batch), np.inf), np.full(len(batch), -np.inf)
        np.minimum.at(least, row, score * floor_percent / 100)
        np.maximum.at(most, row, score)
        return least, most

    def unlike(own, others, score):
        ids, other = own["id"].to_numpy(), others["id"].to_numpy()
        row, positive, bound = positive_scores(own)
        different = own["label"].to_numpy()[:, None] != others["label"].to_numpy()
        found = []
        for k, (i, p) in enumerate(zip(row.tolist(), bound.tolist())):
            j = np.flatnonzero(different[i] & (100 * score[i] >= floor_percent * p) & (score[i] <= p))
            j = j[_best((np.zeros(len(j)),), score[i, j], other[j], negatives)]
            found.append((np.full(len(j), k), j))
        k, j = (np.concatenate(c) for c in zip(*found))
        return pa.table({"anchor_id": ids[row[k]], "positive_id": positive[k], "positive_score": bound[k], "id": other[j], "score": score[row[k], j].astype(np.int64)})

    return _first(search.run(asked, window, unlike), negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
