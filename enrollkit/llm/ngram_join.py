"""Similarity join of documents on their word n-grams, found by MinHash banding.

Documents with equal n-gram sets are collapsed first. The sets' MinHash values are
cut into bands; sets that agree in a whole band meet in a bucket and are compared
there on their full n-gram sets. Tasks return how many links each set has and which
sets hang together, never the pairs, so a large group of near copies costs work but
no quadratic output.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.components import connected_components
from enrollkit.llm.shared import cut_batches, stored, words
from enrollkit.llm.tiles import heads, tiled

#: Rows and n-grams that one side of a tile holds on average at most.
TILE_ROWS, TILE_GRAMS = 1000, 1_000_000
#: N-grams whose hashes are computed at a time.
BATCH_GRAMS = 1_000_000


def banding(threshold: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """(bands, rows per band): the longest bands that find a pair at ``threshold``
    with probability ``recall`` while using at most ``hashes`` hash functions."""
    best = None
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows > hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("the recall needs more hash functions")
    return best


def ngrams(text: Column, n: int) -> Column:
    """Distinct 64-bit hashes of the runs of ``n`` words; a shorter text is one run."""
    return F.transform(F.array(words(text)), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)])))))[0]


def _signatures(bands: int, rows: int):
    odd = (np.random.default_rng(1).integers(0, 2**63, (bands, rows), dtype=np.int64).view(np.uint64) << np.uint64(1)) | np.uint64(1)
    shift, mix = np.uint64(29), np.uint64(0x9E3779B97F4A7C15)

    def sign(batches):
        for batch in cut_batches(batches, "grams", BATCH_GRAMS):
            grams = batch.column("grams")
            sizes = np.diff(grams.offsets.to_numpy()).astype(np.int64)
            values = np.ascontiguousarray(grams.flatten().to_numpy()).view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(sizes), bands), np.uint64)
            if len(full):
                spread = values ^ (values >> shift)
                for b in range(bands):
                    key = np.full(len(full), b, np.uint64)
                    for r in range(rows):
                        h = spread * odd[b, r]
                        h ^= h >> shift
                        key = (key ^ np.minimum.reduceat(h, starts[full])) * mix
                        key ^= key >> shift
                    keys[full, b] = key
            digests = [hashlib.blake2b(np.sort(values[s:s + n]).tobytes(), digest_size=16).digest()
                       for s, n in zip(starts.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(sizes),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)),
                                         pa.array(keys.view(np.int64).ravel()))],
                names=["doc_id", "digest", "n_grams", "keys"])

    return sign


def _shared(grams: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 blocks of the n-grams that two sets or more have."""
    m = len(grams)
    row = np.repeat(np.arange(m), [len(g) for g in grams])
    _, column, seen = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    keep = seen[column] > 1
    row, column = row[keep], np.unique(column[keep], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((m, m), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        block = np.zeros((m, width), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        total += block @ block.T
    return total


def _verify(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        ids, order = np.unique(table["rep"].to_numpy(), return_index=True)  # repeated rows are already among the copies
        copies, side = table["copies"].to_numpy()[order], table["side"].to_numpy()[order]
        lists = table["grams"].combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        grams = [values[offsets[i]:offsets[i + 1]] for i in order]
        size = np.array([len(g) for g in grams], np.float64)
        both = _shared(grams).astype(np.float64)
        linked = both >= threshold * (size[:, None] + size - both) * (1 - 1e-12)
        linked &= np.arange(len(ids))[:, None] < np.arange(len(ids))
        if table["tile"][0]["i"].as_py() != table["tile"][0]["j"].as_py():
            linked &= side[:, None] != side
        kept = table["kept"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)[order]
        for band in range(table["band"][0].as_py()):  # a pair counts in the first bucket that it shares
            linked &= kept[:, band][:, None] != kept[:, band]
        a, b = np.nonzero(linked)
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = n > 0
        return pa.table({"rep": ids[some], "links": n[some].astype(np.int64), "head": heads(len(ids), a, b, ids)[some]})

    return verify


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of ``n``-word
    runs is at least ``threshold``; a text of fewer words is one run. n_links counts
    the other documents linked directly, copies included; class_id is the smallest
    doc_id reachable by links. A repeated row counts as one more copy; rows that share
    a doc_id should have the same text. A null text or one without words links with nothing
    and is its own class. A pair exactly at the threshold is found with probability
    ``recall``, a closer pair with a higher one; no pair below it is linked.
    """
    bands, rows = banding(threshold, recall)
    facts = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), ngrams(F.col("text"), n).alias("grams"))
        .mapInArrow(_signatures(bands, rows), "doc_id long, digest binary, n_grams long, keys array<long>"), "signatures")
    sets = stored(
        facts.where("n_grams > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"),
             F.first("keys").alias("keys")), "sets")
    in_band = sets.select("rep", "n_grams", F.posexplode("keys").alias("band", "key"))
    chunks = F.ceil(F.greatest(F.col("n") / TILE_ROWS, F.col("grams") / TILE_GRAMS))
    buckets = (
        in_band.groupBy("band", "key")
        .agg(F.count("*").alias("n"), F.sum("n_grams").alias("grams"), F.bit_xor(F.xxhash64("rep")).alias("x"),
             F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("y"))
        .where("n > 1")
        .groupBy("n", "grams", "x", "y").agg(F.min(F.struct("band", "key")).alias("b"))  # the same members meet once
        .select("b.band", "b.key", chunks.alias("chunks")))
    members = (
        in_band.join(buckets, ["band", "key"]).groupBy("rep")
        .agg(F.collect_list(F.struct("band", "key", "chunks")).alias("buckets")))
    key_of = F.map_from_entries(F.transform("buckets", lambda b: F.struct(b["band"], b["key"])))
    kept = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.coalesce(F.try_element_at(key_of, b), F.col("rep")))
    meeting = tiled(
        docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
        .join(stored(members.join(sets.select("rep", "copies"), "rep")
                     .select("rep", "copies", "buckets", kept.alias("kept")), "members"), "rep")
        .select("rep", "copies", "buckets", "kept", ngrams(F.col("text"), n).alias("grams"))
        .select("rep", "copies", "kept", "grams", F.inline("buckets")), "chunks", "rep")
    links = stored(meeting.groupBy("key", "band", "tile").applyInArrow(
        _verify(threshold), "rep long, links long, head long"), "found-links")
    reach = connected_components(links.select(F.col("rep").alias("a"), F.col("head").alias("b")))
    classes = (
        sets.select("digest", "rep", "copies")
        .join(links.groupBy(F.col("rep").alias("node")).agg(F.sum("links").alias("links")).join(reach, "node", "left"),
              F.col("rep") == F.col("node"), "left")
        .select("digest", F.coalesce("component", "rep").alias("class_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return facts.where("n_grams > 0").select("doc_id", "digest").join(classes, "digest").select(
        "doc_id", "class_id", "n_links").union(
        facts.where("n_grams = 0").select("doc_id", F.col("doc_id"), F.lit(0).cast("long")))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose class has one with a smaller doc_id."""
    extra = similar_documents(docs).where("class_id < doc_id").select(F.col("doc_id").alias("_extra"))
    return docs.join(extra, docs["doc_id"] == extra["_extra"], "left_anti")
