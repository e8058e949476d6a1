"""Groups above the size limit take the segment-scan path and give the same rows."""

import pytest

from compare import diff

CHAIN_QUERIES = ["gap_islands", "latest_row_per_island", "merge_overlapping_islands", "contiguous_spells",
                 "import_status", "resolve_departures", "import_extract",
                 "spell_neighbors", "warehouse_spell_status", "clean_spells", "transfer_flows"]


def test_ordered_scan_matches_windows(spark):
    import random

    from pyspark.sql import functions as F

    from enrollkit.operators.scan import ordered_scan
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2]), i, rng.randrange(100), rng.random() < 0.3)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, h int, k int, v int, f boolean").repartition(7)
    args = dict(group=["g", "h"], order=["k"], lags=[("v", "pv")], leads=[("v", "nv")],
                counts=[(F.col("f"), "cnt")])
    assert ordered_scan(df, **args).orderBy("k").collect() == \
        ordered_scan(df, large=True, **args).orderBy("k").collect()
