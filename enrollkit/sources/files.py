"""Readers for delivered files: extract CSVs, header CSV tables, dated snapshot sets."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from ..functions.numbers import to_number
from ..operators.rowid import dense_row_index
from .tables import EXTRACT_FIELDS


def clean_header(name: str) -> str:
    """Column name of a delivered header: lower case, non-alphanumerics as '_'.

    ``2-YEAR/4-YEAR`` → ``_2_year_4_year``, ``RECORD_FOUND_Y/N`` → ``record_found_y_n``.
    """
    out = re.sub(r"[^0-9a-z]", "_", name.strip().lower())
    return f"_{out}" if out[:1].isdigit() else out


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Records of header CSV files as text columns, with ``file``, ``block`` and ``at``, which order the records of a file.

    A quoted value may hold line breaks. Files are still read in splits: a line starts a
    record if an even number of quotes comes before it in its file, and that needs only
    one count from each earlier split. Lines of records that cross lines are then
    brought together; all others stay where they are. Lines end in ``\\n`` or ``\\r\\n``;
    blank ones are skipped.
    """
    text = F.decode(F.col("value").cast("binary"), encoding)
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), text.alias("line"))
             .withColumn("odd", (F.length("line") - F.length(F.translate("line", '"', ""))) % 2))
    own = Window.partitionBy("file", "block").orderBy("at")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "block").agg(F.sum("odd").alias("quotes"), F.min("at").alias("first"))
              .withColumn("before", F.coalesce(F.sum("quotes").over(earlier), F.lit(0))).drop("quotes"))
    inside = (F.col("before") + F.sum("odd").over(own) - F.col("odd")) % 2 == 1
    key = F.struct("block", "at", ((F.col("block") == 0) & (F.col("at") == F.col("first"))).alias("header"))
    marked = (lines.join(splits, ["file", "block"]).withColumn("inside", inside)
              .withColumn("record", F.last(F.when(~F.col("inside"), key), ignorenulls=True).over(own))
              .drop("before", "first").checkpoint())
    last = (marked.groupBy("file", "block").agg(F.max("record").alias("latest"))
            .withColumn("carried", F.last("latest", ignorenulls=True).over(earlier)).drop("latest"))
    whole = ~F.col("inside") & (F.col("odd") == 0)
    joined = (marked.where(~whole).join(last, ["file", "block"]).withColumn("record", F.coalesce("record", "carried"))
              .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "at", "line"))).alias("lines"))
              .select("file", "record", F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("line")))
    records = marked.where(whole).select("file", "record", "line").union(joined).where("not record.header")
    line = F.when(F.col("line").endswith("\r"), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    names = spark.read.option("header", True).option("encoding", encoding).option("escape", '"').csv(path).columns
    ddl = ", ".join("`{}` string".format(n.replace("`", "``")) for n in names)
    return (records.withColumn("line", line).where("trim(line) != ''")
            .select("file", "record.block", "record.at", F.from_csv("line", ddl, {"escape": '"'}).alias("values")))


def read_extract(spark: SparkSession, path: str, as_of: str) -> DataFrame:
    """Load delivered extract CSV files (Latin-1, header row) as text columns of one as-of date.

    Every column stays text. ``extract_file`` is the file name and ``line_no`` the
    record's place in its file, the header being 1.
    """
    records = csv_records(spark, path, "ISO-8859-1")
    numbered = dense_row_index(records, ["block", "at"], ["file"], out="_row")
    found = {clean_header(c): F.col(f"values.`{c}`") for c in records.schema["values"].dataType.names}
    return numbered.select(F.col("file").alias("extract_file"), (F.col("_row") + 1).cast("int").alias("line_no"),
                           F.lit(as_of).cast("date").alias("as_of"),
                           *[found.get(c, F.lit(None).cast("string")).alias(c) for c in EXTRACT_FIELDS])


def read_table(spark: SparkSession, path: str, schema: StructType,
               rename: Mapping[str, str] | None = None) -> DataFrame:
    """Read a header CSV table, rename its columns and cast them to ``schema``.

    Numbers may have surrounding spaces and thousands separators. Values that do not
    parse as the declared type become NULL instead of failing the job.
    """
    records = csv_records(spark, path)
    rename = dict(rename or {})
    found = {rename.get(c, c): F.col(f"values.`{c}`") for c in records.schema["values"].dataType.names}

    def typed(field: StructField) -> Column:
        text = found.get(field.name, F.lit(None).cast("string"))
        if isinstance(field.dataType, NumericType):
            text = to_number(text, "int" if isinstance(field.dataType, IntegralType) else "float")
        return text.try_cast(field.dataType).alias(field.name)

    return records.select(*map(typed, schema.fields))


def stack_snapshots(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union dated snapshot tables by column name, tagging each row with its as-of date."""
    out = None
    for as_of, df in sorted(tables.items()):
        tagged = df.withColumn("as_of", F.lit(as_of).cast("date"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
