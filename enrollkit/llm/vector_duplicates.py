"""Near-duplicate vectors by a tiled comparison in the order of principal components.

Vectors with equal labels are compared by cosine. Principal axes put most of a
vector's length into its first coordinates, so the products of those already bound
the cosine: what is missing is at most the product of the remaining lengths. Pairs
are dropped as soon as the bound falls below the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from enrollkit.llm.components import connected_components
from enrollkit.llm.shared import stored
from enrollkit.llm.tiles import heads, tiled

TILE_ROWS = 1000
#: Coordinates after which pairs are tested again, and rows compared with all others at a time.
STAGES, STRIP = (8, 16, 32), 128


def _units(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors, and the same with length 1, in double precision."""
    raw = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    scaled = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Axes (columns) by falling variance of the unit vectors; each task adds up its rows, and Spark the tasks' sums."""

    def partial(batches):
        total = np.zeros((dim, dim))
        for batch in batches:
            if len(batch):
                unit = _units(batch.column(0))[1]
                total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim * dim)), pa.array(total.ravel())], names=["k", "v"])

    sums = vectors.select("embedding").mapInArrow(partial, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).toArrow()
    matrix = np.zeros(dim * dim)
    matrix[sums["k"].to_numpy()] = sums["v"].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(matrix.reshape(dim, dim))[1][:, ::-1])


def close_pairs(unit: np.ndarray, axes: np.ndarray, threshold: float, allowed) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j with cosine >= threshold; ``allowed(i, j)`` filters pairs of index arrays first."""
    y = unit @ axes
    ends = [d for d in STAGES if d < y.shape[1]] + [y.shape[1]]
    rest = [np.sqrt(np.maximum((y[:, d:] ** 2).sum(axis=1), 0)) for d in ends]
    out = []
    for start in range(0, len(y), STRIP):
        own = slice(start, start + STRIP)
        some = y[own, :ends[0]] @ y[:, :ends[0]].T
        i, j = np.nonzero(some + rest[0][own, None] * rest[0] >= threshold - 1e-9)
        some, i = some[i, j], i + start
        keep = (i < j) & allowed(i, j)
        some, i, j = some[keep], i[keep], j[keep]
        for k in range(1, len(ends)):
            part = slice(ends[k - 1], ends[k])
            some = some + np.einsum("nd,nd->n", y[i, part], y[j, part])
            keep = some + rest[k][i] * rest[k][j] >= threshold - 1e-9
            some, i, j = some[keep], i[keep], j[keep]
        edge = np.einsum("nd,nd->n", unit[i], unit[j]) >= threshold - 1e-15  # rotation rounds; decide on the vectors themselves
        out.append((i[edge], j[edge]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _compare(axes: np.ndarray, threshold: float, width: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("rep")
        ids, copies, side = (table[c].to_numpy() for c in ("rep", "copies", "side"))
        cell, tile = table["cell"][0].as_py(), table["tile"][0].as_py()
        unit = _units(table["embedding"].combine_chunks())[1]
        lead = unit @ axes[:, :len(cell)]

        def allowed(i, j):  # a pair meets in several cells and counts in that of its middle
            middle = np.floor((lead[i] + lead[j]) / 2 / width)
            return (middle == cell).all(axis=1) & ((side[i] != side[j]) | (tile["i"] == tile["j"]))

        a, b = close_pairs(unit, axes, threshold, allowed)
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = n > 0
        return pa.table({"rep": ids[some], "links": n[some].astype(np.int64), "head": heads(len(ids), a, b, ids)[some]})

    return compare


def _cells(axes: np.ndarray, reach: float, width: float, leading: int = 2):
    """Adds the cells that a vector's surroundings touch; two linked vectors share that of their middle."""

    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            lead = _units(batch.column("embedding"))[1] @ axes[:, :leading]
            low, high = (np.floor((lead + s * reach / 2) / width).astype(int) for s in (-1, 1))
            cells = [[[int(c) for c in np.unravel_index(k, h - l + 1) + l] for k in range(np.prod(h - l + 1))] for l, h in zip(low, high)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.list_(pa.int64())))], names=[*batch.schema.names, "cells"])

    return place


def similar_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label and length are linked from a cosine of ``threshold``.
    n_links counts the other vectors linked directly; component_id is the smallest
    vec_id reachable by links; kept is true where that is the vector itself. A vector
    without label, null, empty, zero, or with a null or non-finite component links
    with nothing. Equal vectors are collapsed before the comparison.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0))
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.when(
        F.coalesce(usable, F.lit(False)), F.col("embedding")).alias("embedding")), "vectors")
    sets = stored(rows.where("embedding IS NOT NULL").groupBy("label", "embedding")
                  .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct-vectors")
    reach = (2 - 2 * threshold) ** 0.5 * 1.001
    cells = StructField("cells", ArrayType(ArrayType(LongType())))
    found = None
    for (dim,) in sets.select(F.size("embedding")).distinct().collect():
        own = sets.where(F.size("embedding") == dim)
        axes = principal_axes(own, dim)
        placed = stored(
            own.mapInArrow(_cells(axes, reach, 2 * reach), StructType([*own.schema, cells]))
            .withColumn("cell", F.explode("cells")).drop("cells"), "placed-vectors")
        chunks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("chunks"))
        links = tiled(placed.join(chunks, ["label", "cell"]), "chunks", "rep").groupBy("label", "cell", "tile").applyInArrow(
            _compare(axes, threshold, 2 * reach), "rep long, links long, head long")
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    reachable = connected_components(found.select(F.col("rep").alias("a"), F.col("head").alias("b")))
    classes = (sets.join(found.groupBy(F.col("rep").alias("node")).agg(F.sum("links").alias("links")).join(reachable, "node", "left"),
                         F.col("rep") == F.col("node"), "left")
               .select("label", "embedding", F.coalesce("component", "rep").alias("component"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    component = F.coalesce("component", "vec_id")
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
