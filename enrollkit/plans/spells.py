"""Warehouse spells: extract lines → islands → merged spells → neighbours → status.

Everything is keyed by (as_of, student_id, ...). The lines are hash-partitioned
by (as_of, student) once; every later window and aggregate groups on a superset
of that key, so the planner reuses the partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import crm_degree_type, crm_spell_status, warehouse_spell_status
from ..operators.rowid import dense_row_index
from ..operators.scan import ordered_scan
from ..functions.text import drop_last_char, not_blank
from .lines import GAP_DAYS, dated_lines

LINE_ORDER = ["extract_file", "line_no"]


def island_lines(lines: DataFrame, gap: int = GAP_DAYS, large: bool = False) -> DataFrame:
    """Number islands per (as_of, student, college name).

    The previous end is taken in (end, begin, file, line) order; a line starts
    an island when its begin is at least ``gap`` days after it. The island
    number is the running count of starts in (begin, end, file, line) order.
    """
    part = ["as_of", "student_id", "college_name"]
    with_prev = ordered_scan(lines, part, ["end", "begin", *LINE_ORDER],
                             lags=[("end", "previous_end")], large=large)
    starts = F.coalesce(F.datediff("begin", "previous_end") >= gap, F.lit(False))
    return ordered_scan(with_prev, part, ["begin", "end", *LINE_ORDER],
                        counts=[(starts, "island_no")], large=large)


def gap_islands(detail: DataFrame, gap: int = GAP_DAYS, lines: DataFrame | None = None) -> DataFrame:
    """Island number of every dated line (see ``island_lines``)."""
    return spell_chain(detail, gap, lines=lines)[0]


def _latest_line():
    """Struct of the latest line, ordered by (end, begin, file, line)."""
    return F.struct(F.col("end").alias("k_end"), F.col("begin").alias("k_begin"),
                    F.col("extract_file").alias("k_file"), F.col("line_no").alias("k_line"),
                    F.col("enrollment_status").alias("enrollment_status"),
                    F.col("major").alias("major"))


ISLAND_KEY = ["as_of", "student_id", "college_code_branch", "island_no"]


def islands(island_lines: DataFrame, extra_aggs: tuple = ()) -> DataFrame:
    """One row per island with its dates, counts, text maxima and latest line."""
    return (island_lines.groupBy(*ISLAND_KEY)
            .agg(F.min("begin").alias("start"), F.max("end").alias("end"),
                 F.count(F.lit(1)).alias("lines"),
                 F.max(F.col("graduated") == "Y").alias("graduated"),
                 F.max(_latest_line()).alias("latest"),
                 F.min("previous_end").alias("previous_end"),
                 F.max("your_unique_identifier").alias("your_unique_identifier"),
                 F.max("college_name").alias("college_name"),
                 F.max("public_private").alias("public_private"),
                 F.max("_2_year_4_year").alias("_2_year_4_year"),
                 F.max("degree_title").alias("degree_title"),
                 F.max("major").alias("max_major"),
                 *extra_aggs))


def latest_row_per_island(detail: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    isl = spell_chain(detail, gap)[1]
    return isl.select(*ISLAND_KEY,
                      F.col("latest.k_file").alias("extract_file"),
                      F.col("latest.k_line").alias("line_no"),
                      F.col("latest.enrollment_status").alias("enrollment_status"),
                      F.col("latest.major").alias("major"),
                      F.when(F.col("graduated"), "Y").otherwise("N").alias("graduated"))


SPELL_GROUP = ["as_of", "student_id", "college_code_branch"]


def merge_islands(isl: DataFrame, extra_aggs: tuple = (), large: bool = False) -> DataFrame:
    """Fold islands whose predecessor's end lies inside them into one spell.

    Islands are ordered by (start, end, island_no) per (as_of, student, code);
    an island wholly inside its predecessor starts a new spell. The predecessor
    is the previous island, so a chain joins fully.
    """
    order = ["start", "end", "island_no"]
    with_prev = ordered_scan(isl, SPELL_GROUP, order, lags=[("end", "_prev_end")], large=large)
    prev_end = F.col("_prev_end")
    joins = prev_end.isNotNull() & (prev_end >= F.col("start")) & (prev_end <= F.col("end"))
    numbered = ordered_scan(with_prev, SPELL_GROUP, order, counts=[(~joins, "spell_no")], large=large)
    island_order = F.struct("start", "end", "island_no")
    return (numbered.groupBy(*SPELL_GROUP, "spell_no")
            .agg(F.min("start").alias("start_date"), F.max("end").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("islands"),
                 F.sum("lines").alias("lines"),
                 F.min_by("island_no", island_order).alias("first_island_no"),
                 F.max_by("latest", island_order).alias("last_island_latest"),
                 F.max("latest").alias("latest"),
                 F.max("graduated").alias("graduated"),
                 F.min("previous_end").alias("previous_end"),
                 F.max("your_unique_identifier").alias("your_unique_identifier"),
                 F.max("college_name").alias("college_name"),
                 F.max("public_private").alias("public_private"),
                 F.max("_2_year_4_year").alias("_2_year_4_year"),
                 F.max("degree_title").alias("degree_title"),
                 F.max("max_major").alias("max_major"),
                 *extra_aggs)
            .drop("spell_no"))


def merged_spells(detail: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Spells with neighbours and status, one row per spell."""
    return spell_chain(detail, gap)[2]


def merge_overlapping_islands(detail: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    return merged_spells(detail, gap).select(*SPELL_GROUP, "start_date", "end_date", "islands", "lines")


def with_neighbors(spells: DataFrame, large: bool = False) -> DataFrame:
    """Next start, next and previous college and days to the next spell, per (as_of, student)."""
    part = ["as_of", "student_id"]
    order = ["start_date", "end_date", "college_code_branch"]
    return (ordered_scan(spells, part, order,
                         lags=[("college_code_branch", "prev_college")],
                         leads=[("start_date", "next_start"), ("college_code_branch", "next_college")],
                         large=large)
            .withColumn("days_to_next", F.datediff("next_start", "end_date")))


def spell_neighbors(detail: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    return merged_spells(detail, gap).select(
        *SPELL_GROUP, "start_date", "end_date", "next_start", "next_college", "prev_college",
        "days_to_next")


def with_status(neighbored: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    status = warehouse_spell_status(F.col("graduated"), F.col("latest.enrollment_status"),
                                    F.col("college_code_branch"), F.col("next_college"),
                                    F.col("days_to_next"), gap)
    return neighbored.withColumn("status", status)


def warehouse_spell_status_table(detail: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    return merged_spells(detail, gap).select(*SPELL_GROUP, "start_date", "end_date", "status")


CLEAN_SPELL_COLUMNS = [
    "as_of", "id", "your_unique_identifier", "college_text__c", "college_code_branch",
    "public_private", "_2_year_4_year", "previous_end_date__c", "start_date__c", "end_date__c",
    "next_start_date__c", "daysgap", "date_last_verified__c", "status__c", "data_source__c",
    "degree_text__c", "major_text__c", "index_for_debugging",
]


def clean_spells(detail: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Seventeen-column warehouse spell table per extract, with a trace index per as_of."""
    spells = merged_spells(detail, gap)
    shaped = spells.select(
        "as_of",
        F.concat("your_unique_identifier", "college_code_branch",
                 F.col("first_island_no").cast("string")).alias("id"),
        "your_unique_identifier",
        F.col("college_name").alias("college_text__c"),
        "college_code_branch", "public_private", "_2_year_4_year",
        F.col("previous_end").alias("previous_end_date__c"),
        F.col("start_date").alias("start_date__c"),
        F.col("end_date").alias("end_date__c"),
        F.col("next_start").alias("next_start_date__c"),
        F.col("days_to_next").alias("daysgap"),
        F.col("as_of").alias("date_last_verified__c"),
        F.col("status").alias("status__c"),
        F.lit("National Student Clearinghouse").alias("data_source__c"),
        F.col("degree_title").alias("degree_text__c"),
        F.col("last_island_latest.major").alias("major_text__c"))
    indexed = dense_row_index(shaped, ["id", "start_date__c", "end_date__c"], ["as_of"],
                              out="index_for_debugging")
    return indexed.select(*CLEAN_SPELL_COLUMNS)


CRM_SPELL_COLUMNS = [
    "as_of", "id", "your_unique_identifier", "college_text__c", "college_code_branch",
    "start_date__c", "end_date__c", "date_last_verified__c", "status__c", "degree_type__c",
    "data_source__c", "degree_text__c", "major_text__c", "daysgap", "next_start_date__c",
]


def crm_spells(detail: DataFrame, degree_overrides: DataFrame | None = None, gap: int = GAP_DAYS) -> DataFrame:
    """CRM-shaped variant of the spells: a CRM degree type and its own departure statuses.

    The degree type is classified on every line (college level first) and the
    spell takes the greatest; a graduated spell still without one takes the type
    that ``degree_overrides`` (college_name, degree_type) lists for its college,
    whose name may be in another case. The major is the greatest over the
    spell's lines.
    """
    lines = dated_lines(detail).withColumn(
        "line_degree_type", crm_degree_type("degree_title", "_2_year_4_year", "graduated"))
    n = spell_chain(detail, gap, lines=lines,
                    island_extra=(F.max("line_degree_type").alias("degree_type"),),
                    spell_extra=(F.max("degree_type").alias("degree_type"),))[2]
    status = crm_spell_status(F.col("graduated"), F.col("latest.enrollment_status"),
                              F.col("college_code_branch"), F.col("next_start"),
                              F.col("next_college"), F.col("days_to_next"), gap)
    degree = F.col("degree_type")
    if degree_overrides is not None:
        listed = degree_overrides.groupBy(F.upper("college_name").alias("_college")).agg(F.max("degree_type").alias("_listed"))
        n = n.join(listed, F.upper("college_name") == F.col("_college"), "left")
        degree = F.when((degree == "") & F.col("graduated"), F.coalesce("_listed", degree)).otherwise(degree)
    return n.select(
        "as_of",
        F.concat("your_unique_identifier", "college_code_branch",
                 F.col("first_island_no").cast("string")).alias("id"),
        "your_unique_identifier",
        F.col("college_name").alias("college_text__c"),
        "college_code_branch",
        F.col("start_date").alias("start_date__c"),
        F.col("end_date").alias("end_date__c"),
        F.col("as_of").alias("date_last_verified__c"),
        status.alias("status__c"),
        degree.alias("degree_type__c"),
        F.lit("National Student Clearinghouse").alias("data_source__c"),
        F.col("degree_title").alias("degree_text__c"),
        F.col("max_major").alias("major_text__c"),
        F.col("days_to_next").alias("daysgap"),
        F.col("next_start").alias("next_start_date__c"))


def write_clean_spells(detail: DataFrame, path: str, gap: int = GAP_DAYS) -> None:
    """Write the spells of the extracts in ``detail``, replacing only those as_of partitions."""
    from ..sources.sinks import replace_partitions
    replace_partitions(clean_spells(detail, gap), path, "as_of")


LARGE_GROUP_LINES = 5_000_000


def large_groups(detail: DataFrame, limit: int) -> DataFrame:
    """(as_of, student_id) of groups with more than ``limit`` found lines.

    Counted on the raw lines with a map-side partial aggregate, so this never
    moves the lines themselves; the result has at most (lines / limit) rows.
    """
    found = detail.where((F.col("record_found_y_n") == "Y") & not_blank("college_code_branch"))
    sizes = (found.groupBy("as_of", drop_last_char("your_unique_identifier").alias("student_id"))
             .agg(F.count(F.lit(1)).alias("_rows")))
    return sizes.where(F.col("_rows") > limit).select("as_of", "student_id")


def spell_chain(detail: DataFrame, gap: int = GAP_DAYS, lines: DataFrame | None = None,
                island_extra: tuple = (), spell_extra: tuple = (),
                limit: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Island lines, islands and spells (with neighbours and status) of every extract.

    (as_of, student) groups of up to ``limit`` lines run on windows over the
    single (as_of, student) shuffle. Larger groups, such as one placeholder
    identifier shared by many lines, run every ordered step as a segment scan
    so no task holds the whole group; both give the same rows. When no group
    is that large, only the window plan is built.
    """
    lines = dated_lines(detail) if lines is None else lines
    limit = LARGE_GROUP_LINES if limit is None else limit

    def chain(branch: DataFrame, large: bool):
        il = island_lines(branch, gap, large)
        isl = islands(il, island_extra)
        spells = with_status(with_neighbors(merge_islands(isl, spell_extra, large), large), gap)
        return il, isl, spells

    big = large_groups(detail, limit)
    if big.isEmpty():
        return chain(lines, False)
    flagged = lines.join(F.broadcast(big.withColumn("_large", F.lit(True))), ["as_of", "student_id"], "left")
    small = chain(flagged.where(F.col("_large").isNull()).drop("_large"), False)
    large = chain(flagged.where(F.col("_large")).drop("_large"), True)
    return tuple(a.unionByName(b) for a, b in zip(small, large))
