"""Language prediction: sums over all segmentations, held-out accuracy and odd texts."""

import base64
import os

import numpy as np

from enrollkit.llm import languages

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b" ", b" a"]


def cuts(word):
    """All ways to cut the word into pieces, as lists of piece numbers."""
    return [[i, *rest] for i, p in enumerate(PIECES) if word.startswith(p) for rest in cuts(word[len(p):])] if word else [[]]


def test_passes_equal_the_sum_over_all_cuts():
    words = [b" abab", b"a", b" ", b"bbaba", b" aabba"]
    chance = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 3).T
    lattice = languages.Lattice(languages.Vocabulary(PIECES), words)
    chances = [np.array([np.prod(chance[way], axis=0) for way in cuts(w)]) for w in words]
    assert np.allclose(lattice.forward(chance)[lattice.last], [c.sum(0) for c in chances])
    counts = np.arange(15.0).reshape(5, 3)
    want = np.zeros_like(chance)
    for w, c, n in zip(words, chances, counts):
        for way, share in zip(cuts(w), c / c.sum(0) * n):
            np.add.at(want, way, share)
    assert np.allclose(lattice.expected(chance, counts), want)


def test_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = languages.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    hidden = docs.withColumn("lang", languages.F.when(languages.held_out(languages.F.col("doc_id")), "xx").otherwise(languages.F.col("lang")))
    again = {r.doc_id: (r.lang_pred, round(r.score, 9)) for r in languages.predict_languages(hidden).collect()}
    assert all(again[r.doc_id] == (r.lang_pred, round(r.score, 9)) for r in found)


def test_odd_texts(spark, tmp_path):
    rows = [(1, "hello there", "en"), (7, "guten tag", "de"), (3, None, "en"), (5, " 12 !\n", "de"), (6, "tag " * 50_000, None),
            (8, "guten" * 50_000, "de"), (9, "ॐ漢字", "en"), (None, "hello", "en"), (9, "hello", None), (9, "", None)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, lang string, words string, word string")
    found = languages.predict_languages(df).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    named = {(r.doc_id, r.lang_pred) for r in found}
    assert {(3, "und"), (5, "und"), (6, "de"), (8, "de"), (None, "en"), (9, "en"), (9, "und")} <= named
    assert {r.lang_pred for r in languages.predict_languages(df.withColumn("lang", languages.F.lit(None).cast("string"))).collect()} == {"und"}
    assert languages.predict_languages(df.limit(0)).count() == 0
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    assert {r.lang_pred for r in languages.predict_languages(df, str(ranks)).collect()} == {"en", "de", "und"}
