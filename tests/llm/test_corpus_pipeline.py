"""All stages of the corpus pipeline on odd rows and extra columns."""

import os
from enrollkit.llm import ngram_join

EXTRA = ["facts", "grams", "whole", "blank", "stretches", "pattern", "size", "at", "spans", "keys", "class_id", "_extra"]


def test_one_of_each_class_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(5, text), (3, text + " end"), (9, text), (4, "another text of six words"), (7, None), (8, None), (None, "a single row without id here")]
    kept = ngram_join.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {3, 4, 7, 8, None}
