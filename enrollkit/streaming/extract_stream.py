"""Extract lines as a stream: first/last report per student, and line validation.

Both jobs read Parquet files as they land in a folder, keep their progress in
a checkpoint folder, and write results so that replaying a batch after a stop
replaces, never duplicates, its output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..sources.sinks import PART, file_system, upsert_parts
from ..sources.tables import table_path


def read_lines(spark: SparkSession, folder: str, file_glob: str, schema,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def first_seen_aggregate(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("your_unique_identifier")
            .agg(F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"),
                 F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.max(F.col("record_found_y_n") == "Y"), F.lit(False)).alias("found")))


def run_student_first_seen(lines: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Maintain per-student first and last report dates; runs until the input is drained.

    The aggregate's state lives in the checkpoint. A batch brings the students it
    reports with their totals so far, which replace those in the output; parts of the
    output without such a student aren't touched. A restart neither loses nor
    double-counts lines, since totals can be written again. Read the output with
    ``student_first_seen``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert_parts(output_path, batch, "your_unique_identifier")
        finally:
            batch.unpersist()

    q = (first_seen_aggregate(lines).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint_path)
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()


def student_first_seen(spark: SparkSession, output_path: str) -> DataFrame:
    """The result that ``run_student_first_seen`` keeps."""
    return spark.read.parquet(output_path).drop(PART)


CODE_PATTERN = r"^[0-9]{6}-[0-9]{2}$"


def invalid_reason(c=F.col) -> Column:
    """First failing check of a line, or NULL for a valid line."""
    found = c("record_found_y_n") == "Y"
    begin, end = parse_ymd("enrollment_begin"), parse_ymd("enrollment_end")
    term_bad = begin.isNull() | end.isNull() | (end < begin)
    return (F.when(~F.coalesce(c("record_found_y_n").isin("Y", "N"), F.lit(False)), "found_flag")
            .when(found & ~F.coalesce(c("college_code_branch").rlike(CODE_PATTERN), F.lit(False)),
                  "college_code")
            .when(found & (c("graduated") == "N") & term_bad, "term_dates")
            .when(found & (c("graduated") == "Y") & parse_ymd("graduation_date").isNull(), "award_date")
            .when(found & ~F.coalesce(c("graduated").isin("Y", "N"), F.lit(False)), "graduated_flag"))


def run_validation(lines: DataFrame, raw_path: str, quarantine_path: str, checkpoint_path: str) -> None:
    """Append valid lines to the raw table and invalid ones, with a reason, to quarantine.

    Each micro-batch writes under its own ``batch_id`` partition with dynamic
    overwrite, so a batch replayed after a stop replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", invalid_reason()).withColumn("batch_id", F.lit(batch_id))
        tagged.persist()
        try:
            (tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(raw_path))
            (tagged.where(F.col("reason").isNotNull()).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
        finally:
            tagged.unpersist()

    q = (lines.writeStream.option("checkpointLocation", checkpoint_path)
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()


def streamed_table(spark: SparkSession, data_dir: str, name: str, job: str) -> tuple[DataFrame, str]:
    """Stream one input table of ``data_dir``, a file or a folder of files, and return it with a fresh output folder."""
    from ..session import scratch_path
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    files, make = file_system(table, path)
    folder, names = (path, "*") if files.getFileStatus(make(path)).isDirectory() else (data_dir, f"{name}.parquet")
    return read_lines(spark, folder, names, table.schema), scratch_path(spark, job)
