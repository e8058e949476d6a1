"""Writers: partition-replacing tables, single CSV files, split folders, merges."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Options under which a CSV file holds every value as it is, white space included.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def replace_partitions(df: DataFrame, path: str, partition_by: str | list[str],
                       fmt: str = "parquet", **options) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    Dynamic partition overwrite makes a rerun of the same dates idempotent:
    each date is replaced whole, never appended twice. Rows are gathered by
    partition, and adaptive execution spreads a large one over several tasks.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *[F.col(c) for c in cols]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).format(fmt).options(**options).save(path))


def file_system(df: DataFrame, path: str):
    """(file system of ``path``, constructor of its paths), as Spark's own storage settings give them."""
    spark = df.sparkSession
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> str | None:
    """Full rebuild of a table: written beside the old one, then put in its place.

    If the job fails, the old table is still there. Afterwards the old table is kept
    under the returned name, for its owner to remove; None if there was none.
    """
    files, make = file_system(df, path)
    run = uuid.uuid4().hex
    staging, replaced = f"{path.rstrip('/')}.new-{run}", f"{path.rstrip('/')}.replaced-{run}"
    df.write.format(fmt).save(staging)
    had_one = files.exists(make(path))
    if had_one and not files.rename(make(path), make(replaced)):
        raise OSError(f"could not move the old table {path}")
    if not files.rename(make(staging), make(path)):
        raise OSError(f"could not put {staging} in place of {path}")
    return replaced if had_one else None


#: Column that says which part of a divided table a row is in, and the usual number of parts.
PART, PARTS = "table_part", 64


def _placed(df: DataFrame, key: str, parts: int) -> DataFrame:
    return df.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))


def start_parts(df: DataFrame, path: str, key: str, parts: int = PARTS) -> None:
    """Write ``df`` as a divided table for ``upsert_parts``, unless ``path`` exists."""
    files, make = file_system(df, path)
    if not files.exists(make(path)):
        replace_partitions(_placed(df, key, parts), path, PART)


def upsert_parts(path: str, changes: DataFrame, key: str, parts: int = PARTS) -> None:
    """Apply ``changes`` to the table at ``path``, rewriting only the parts that hold one of their keys.

    The table is divided by the hash of ``key`` into ``parts`` folders, always the same
    number, and starts with the first changes. Applying the same changes again leaves it
    as it is, so a failed run can be repeated.
    """
    spark = changes.sparkSession
    files, make = file_system(changes, path)
    placed = _placed(changes, key, parts)
    if files.exists(make(path)):
        touched = [r[0] for r in placed.select(PART).distinct().collect()]
        old = spark.read.parquet(path).where(F.col(PART).isin(touched))
        # The parts to be replaced are read here, so the new rows are stored before.
        placed = upsert(old, placed, key).checkpoint()
    replace_partitions(placed, path, PART)


def write_single_csv(df: DataFrame, folder: str, file_name: str, order_by: list[str] | None = None,
                     shape: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Write ``df`` as one header CSV file named ``file_name`` inside ``folder``.

    Spark writes a folder of part files; a single named file is what the people
    downstream of these jobs open. Only the final rows are gathered in one task. The
    part file is renamed through Hadoop's file system, so ``folder`` can be on any
    storage. A file of that name must not exist yet. ``shape`` makes the written columns
    from the gathered rows, so that fixed and repeated values needn't be sent to that task.
    """
    staging, target = os.path.join(folder, f"_{file_name}.{uuid.uuid4().hex}"), os.path.join(folder, file_name)
    files, path = file_system(df, staging)
    if files.exists(path(target)):
        raise FileExistsError(target)
    one = shape(df.repartition(1)) if shape else df.repartition(1)
    (one.sortWithinPartitions(*order_by) if order_by else one).write.options(**CSV).csv(staging)
    part = files.globStatus(path(os.path.join(staging, "part-*")))[0].getPath()
    if not files.rename(part, path(target)):
        raise OSError(f"could not name the written file {target}")
    files.delete(path(staging), True)
    return target


def write_split(df: DataFrame, path: str, by: str, sort_by: list[str], fmt: str = "csv") -> None:
    """One folder per value of ``by``. Its files hold consecutive ranges of ``sort_by``, each sorted,
    so a large value is spread over several tasks."""
    (df.repartitionByRange(by, *sort_by).sortWithinPartitions(by, *sort_by)
     .write.mode("overwrite").options(**CSV).partitionBy(by).format(fmt).save(path))


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` with matching ``changes`` applied, plus new rows.

    ``changes`` carries a subset of ``target``'s columns; a changed column
    takes the new value even when it is NULL. Rows of ``changes`` whose key is
    absent from ``target`` are appended. Planned as one full outer join.
    """
    change_cols = [c for c in changes.columns if c != key]
    t = target.alias("t")
    c = changes.withColumn("_changed", F.lit(True)).alias("c")
    joined = t.join(c, F.col(f"t.{key}") == F.col(f"c.{key}"), "full_outer")
    out = []
    for name in target.columns:
        if name == key:
            out.append(F.coalesce(F.col(f"t.{key}"), F.col(f"c.{key}")).alias(key))
        elif name in change_cols:
            out.append(F.when(F.col("c._changed"), F.col(f"c.{name}"))
                       .otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.col(f"t.{name}").alias(name))
    return joined.select(*out)
