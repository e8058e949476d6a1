"""Import of the newest extract into CRM-shaped enrollment spells.

validation → found lines → contiguous spells → status → departures → CRM ids.
The import spells break on the gap from the *previous line's* end (strictly
more than the gap) and after an award; the warehouse spells differ on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..functions.labels import TBD_DEGREE, guess_degree_type
from ..functions.text import (branch_key, drop_last_char, drop_trailing_underscore, is_blank,
                              main_key, not_blank, title_case)
from ..operators.scan import ordered_scan
from .lines import GAP_DAYS, dated_lines
from .raw import newest


class IncompleteLookup(RuntimeError):
    """The extract names degree titles or colleges that the lookups lack."""

    def __init__(self, titles: int, colleges: int):
        self.titles = titles
        self.colleges = colleges
        super().__init__(f"{titles} unlisted degree titles, {colleges} unlisted colleges")


# ---------------------------------------------------------------- lookups

def latest_listing(colleges: DataFrame) -> DataFrame:
    """One row per opeid: the line listed last wins."""
    return (colleges.groupBy("opeid")
            .agg(F.max_by(F.struct("ncesid", "name"), "line_no").alias("c"))
            .select("opeid", F.col("c.ncesid").alias("ncesid"), F.col("c.name").alias("name")))


def degree_lookup(degrees: DataFrame) -> DataFrame:
    """One row per listed title: the line listed last wins."""
    return (degrees.groupBy("update_degree")
            .agg(F.max_by("degree_type", "line_no").alias("listed_type")))


def well_formed_code(c: str = "college_code_branch"):
    return F.col(c).rlike(r"^[0-9]{6}-[0-9]{2}$")


def resolve_keys(df: DataFrame, colleges: DataFrame, code: str = "college_code_branch") -> DataFrame:
    """Add ``branch_key``, ``main_key``, ``matched``, ``ncesid`` and ``name`` to rows with a college code.

    The listing is looked up first by the branch key, then by the main-campus
    key. It is a fixed lookup with one row per listed college, so both joins
    can be broadcast and the rows keep their partitioning.
    """
    listed = latest_listing(colleges)
    b = listed.select(F.col("opeid").alias("branch_key"), F.lit(True).alias("_b_hit"),
                      F.col("ncesid").alias("_b_nces"), F.col("name").alias("_b_name"))
    m = listed.select(F.col("opeid").alias("main_key"), F.lit(True).alias("_m_hit"),
                      F.col("ncesid").alias("_m_nces"), F.col("name").alias("_m_name"))
    keyed = df.withColumn("branch_key", branch_key(code)).withColumn("main_key", main_key(code))
    j = keyed.join(b, "branch_key", "left").join(m, "main_key", "left")
    return (j.withColumn("matched", F.when(F.col("_b_hit"), "branch").when(F.col("_m_hit"), "main"))
            .withColumn("ncesid", F.when(F.col("_b_hit"), F.col("_b_nces")).otherwise(F.col("_m_nces")))
            .withColumn("name", F.when(F.col("_b_hit"), F.col("_b_name")).otherwise(F.col("_m_name")))
            .drop("_b_hit", "_b_nces", "_b_name", "_m_hit", "_m_nces", "_m_name"))


def resolve_college(detail: DataFrame, colleges: DataFrame) -> DataFrame:
    """Each well-formed college code → listed college (branch first, then main campus)."""
    codes = (detail.where(not_blank("college_code_branch") & well_formed_code())
             .select("college_code_branch").distinct())
    return resolve_keys(codes, colleges).select(
        "college_code_branch", "branch_key", "main_key", "matched", "ncesid", "name")


def missing_degree_titles(detail: DataFrame, degrees: DataFrame) -> DataFrame:
    """Non-blank titles of the newest extract that the degree lookup lacks."""
    titles = (newest(detail).where(not_blank("degree_title"))
              .select("degree_title").distinct())
    listed = degrees.select(F.col("update_degree").alias("degree_title"))
    return (titles.join(listed, "degree_title", "left_anti")
            .withColumn("guess", guess_degree_type("degree_title")))


def missing_colleges(detail: DataFrame, colleges: DataFrame) -> DataFrame:
    """Codes of the newest extract unknown under both their branch and main-campus key."""
    lines = newest(detail).where(not_blank("college_code_branch") & well_formed_code())
    last_seen = (lines.groupBy("college_code_branch")
                 .agg(F.max_by(F.struct("college_name", "college_state", "public_private"),
                               F.struct("extract_file", "line_no")).alias("s")))
    keys = colleges.select(F.col("opeid").alias("k")).distinct()
    keyed = (last_seen.withColumn("opeid", branch_key("college_code_branch"))
             .withColumn("main", main_key("college_code_branch")))
    unknown = (keyed.join(keys, keyed.opeid == keys.k, "left_anti")
               .join(keys, F.col("main") == keys.k, "left_anti"))
    return unknown.select("college_code_branch", "opeid", F.lit("?").alias("ncesid"),
                          F.col("s.college_name").alias("college_name"),
                          F.col("s.college_state").alias("college_state"),
                          F.col("s.public_private").alias("public_private"))


def check_lookups(detail: DataFrame, colleges: DataFrame, degrees: DataFrame) -> None:
    """Raise ``IncompleteLookup`` when the newest extract needs lookup rows that are missing. It tells how many."""
    titles = missing_degree_titles(detail, degrees).count()
    codes = missing_colleges(detail, colleges).count()
    if titles or codes:
        raise IncompleteLookup(titles, codes)


# ---------------------------------------------------------------- lines

def found_records(detail: DataFrame) -> DataFrame:
    """Lines of students with any found record in the extract, without their 'not found' lines.

    The qualifying (as_of, identifier) keys come from a partial aggregate and
    are semi-joined back, so even a much-repeated identifier is never held by
    one task (adaptive execution splits a skewed join partition).
    """
    keys = ["as_of", "your_unique_identifier"]
    qualifying = (detail.groupBy(*keys).agg(F.max(F.col("record_found_y_n") == "Y").alias("_q"))
                  .where(F.col("_q")).select(*keys))
    return (detail.where(~F.coalesce(F.col("record_found_y_n") == "N", F.lit(False)))
            .join(qualifying, keys, "left_semi"))


def normalize_detail(detail: DataFrame) -> DataFrame:
    """The import's working fields of every line."""
    hs4 = F.col("high_school_grad_date").substr(1, 4)
    award = parse_ymd("graduation_date")
    begin_blank = is_blank("enrollment_begin")
    return detail.select(
        "extract_file", "line_no",
        drop_last_char("your_unique_identifier").alias("student_id"),
        F.when(hs4.rlike(r"^[0-9]{4}$"), hs4.cast("int")).alias("hs_class"),
        parse_ymd("enrollment_begin").alias("begin_date"),
        parse_ymd("enrollment_end").alias("end_date"),
        award.alias("award_date"),
        F.when(begin_blank, award).otherwise(parse_ymd("enrollment_begin")).alias("event_start"),
        F.when(begin_blank, award).otherwise(parse_ymd("enrollment_end")).alias("event_end"),
        branch_key("college_code_branch").alias("branch_key"),
        main_key("college_code_branch").alias("main_key"))


def college_lines(detail: DataFrame, colleges: DataFrame) -> DataFrame:
    """Dated found lines keyed by college: the listed ncesid, else the raw code.

    Lines keep their partitioning by student: the college listing is a small
    fixed lookup joined by key.
    """
    lines = resolve_keys(dated_lines(detail), colleges).drop("branch_key", "main_key", "matched", "name")
    return lines.withColumn("college", F.coalesce("ncesid", "college_code_branch"))


SPELL_PART = ["as_of", "student_id", "college"]
SPELL_ORDER = ["begin", "extract_file", "line_no"]


def number_contiguous(lines: DataFrame, gap: int = GAP_DAYS, large: bool = False) -> DataFrame:
    """Spell numbers (from 1): break after more than ``gap`` days or after an award."""
    with_prev = ordered_scan(lines, SPELL_PART, SPELL_ORDER,
                             lags=[("end", "_prev_end"), ("graduated", "_prev_grad")], large=large)
    prev_end, prev_grad = F.col("_prev_end"), F.col("_prev_grad")
    starts = (F.col("_prev_end").isNull() | (F.datediff("begin", prev_end) > gap)
              | ((prev_grad == "Y") & ~F.coalesce(F.col("graduated") == "Y", F.lit(False))))
    return (ordered_scan(with_prev, SPELL_PART, SPELL_ORDER, counts=[(starts, "spell_no")], large=large)
            .drop("_prev_end", "_prev_grad"))


def numbered_branches(detail: DataFrame, colleges: DataFrame, gap: int = GAP_DAYS,
                      limit: int | None = None) -> list[DataFrame]:
    """Numbered lines, split into window-sized (as_of, student) groups and oversized ones.

    Oversized groups (see ``spells.large_groups``) are numbered by segment
    scans; the list has one entry when there are none.
    """
    from . import spells
    limit = spells.LARGE_GROUP_LINES if limit is None else limit
    lines = college_lines(detail, colleges)
    big = spells.large_groups(detail, limit)
    if big.isEmpty():
        return [number_contiguous(lines, gap)]
    flagged = lines.join(F.broadcast(big.withColumn("_large", F.lit(True))), ["as_of", "student_id"], "left")
    return [number_contiguous(flagged.where(F.col("_large").isNull()).drop("_large"), gap),
            number_contiguous(flagged.where(F.col("_large")).drop("_large"), gap, large=True)]


def contiguous_spells(detail: DataFrame, colleges: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    cols = ["extract_file", "line_no", "as_of", "student_id", "college", "begin", "end", "spell_no"]
    parts = [b.select(*cols) for b in numbered_branches(detail, colleges, gap)]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def collapse_spells(numbered: DataFrame, degrees: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """One row per import spell with its status (Graduated, T/W, Attending) and degree type."""
    order = F.struct(*SPELL_ORDER)
    first = F.struct("begin", "_2_year_4_year", "first_name", "last_name",
                     "high_school_grad_date", "college_name", "ncesid")
    spells = (numbered.groupBy(*SPELL_PART, "spell_no")
              .agg(F.min_by(first, order).alias("first"),
                   F.max("end").alias("end_date"),
                   F.max("graduated").alias("graduated"),
                   F.max(F.when(not_blank("degree_title"), F.col("degree_title"))).alias("degree_title"),
                   F.max("enrollment_status").alias("status_code"),
                   F.max_by("enrollment_status", order).alias("last_code"),
                   F.max("major").alias("major")))
    status = (F.when(F.col("graduated") == "Y", "Graduated")
              .when((F.col("last_code") == "W") | (F.datediff("as_of", "end_date") > gap), "T/W")
              .otherwise("Attending"))
    listed = degree_lookup(degrees)
    no_title = F.when(F.col("first._2_year_4_year").startswith("4"), "Bachelor's").otherwise(TBD_DEGREE)
    return (spells.withColumn("start_date", F.col("first.begin"))
            .withColumn("status", status)
            .join(listed, spells.degree_title == listed.update_degree, "left")
            .withColumn("degree_type", F.when(F.col("degree_title").isNull(), no_title)
                        .otherwise(F.col("listed_type")))
            .drop("update_degree", "listed_type"))


def newest_spells(detail: DataFrame, colleges: DataFrame, degrees: DataFrame,
                  gap: int = GAP_DAYS) -> DataFrame:
    # Spells use found ('Y') lines only; every such line belongs to a group
    # with a found record, so the found-records filter changes nothing here.
    lines = newest(detail)
    parts = [collapse_spells(b, degrees, gap) for b in numbered_branches(lines, colleges, gap)]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def import_status(detail: DataFrame, colleges: DataFrame, degrees: DataFrame,
                  gap: int = GAP_DAYS) -> DataFrame:
    return newest_spells(detail, colleges, degrees, gap).select(
        "student_id", "college", "spell_no", "start_date", "end_date", "graduated",
        "degree_title", "status_code", "last_code", "status", "degree_type")


ANCHOR_START = "1901-01-01"


FOLD_LIMIT = 10_000


def resolve_departures_of(spells: DataFrame, gap: int = GAP_DAYS, fold_limit: int = FOLD_LIMIT) -> DataFrame:
    """Split T/W spells into Withdrew or Transferred out; every other column is kept.

    Students with up to ``fold_limit`` spells (everyone, in practice) are
    walked by an in-row fold; any larger group, such as a placeholder
    identifier shared by many lines, takes the distributed chain path, which
    gives the same answer without gathering the group.
    """
    sizes = spells.groupBy("student_id").agg(F.count(F.lit(1)).alias("_spells"))
    # Both paths and the size check read these rows; store them once.
    sized = spells.join(sizes, "student_id").checkpoint(eager=True)
    small = _fold_departures(sized.where(F.col("_spells") <= fold_limit).drop("_spells"), gap)
    large = sized.where(F.col("_spells") > fold_limit).drop("_spells")
    if large.isEmpty():
        return small
    return small.unionByName(_chain_departures(large, gap))


def _chain_departures(spells: DataFrame, gap: int) -> DataFrame:
    """The departure rule for large groups: kept chain, running kept-count, next start."""
    from ..operators.chains import kept_chain
    order = ["start_date", "college", "spell_no"]
    chained = kept_chain(spells, "student_id", order, "start_date", "end_date",
                         F.lit(ANCHOR_START).cast("date"))
    scanned = ordered_scan(chained, ["student_id"], ["_rank"], leads=[("start_date", "_next_start")],
                           counts=[(F.col("_kept"), "_k")], large=True)
    kept_ends = scanned.where(F.col("_kept")).select("student_id", "_k", F.col("end_date").alias("_kept_end"))
    j = scanned.join(kept_ends, ["student_id", "_k"], "left")
    anchor = F.coalesce(F.col("_kept_end"), F.lit(ANCHOR_START).cast("date"))
    nxt, end = F.col("_next_start"), F.col("end_date")
    withdrew = (nxt.isNull() | (F.datediff(nxt, end) > gap)) & (end >= anchor)
    status = F.when(F.col("status") == "T/W",
                    F.when(withdrew, "Withdrew").otherwise("Transferred out")).otherwise(F.col("status"))
    return j.withColumn("status", status).select(*spells.columns)


def _fold_departures(spells: DataFrame, gap: int) -> DataFrame:
    """The departure rule as one fold per student.

    Walking a student's spells by (start, college, spell_no), an anchor end is
    replaced by a spell's end whenever that spell starts after it. A T/W spell
    is Withdrew when it is last or the next spell starts more than ``gap`` days
    after its end, and its end is not before the anchor. The walk is a fold
    over one student's spells (a handful per person), run as one
    ``aggregate`` per student after a single shuffle on the student key.
    """
    key = ["start_date", "college", "spell_no"]
    rest = [c for c in spells.columns if c not in key and c != "student_id"]
    per_student = (spells.groupBy("student_id")
                   .agg(F.array_sort(F.collect_list(F.struct(*key, *rest))).alias("s")))
    anchors = F.aggregate(
        "s",
        F.struct(F.lit(ANCHOR_START).cast("date").alias("a"),
                 F.array().cast("array<date>").alias("list")),
        lambda acc, x: F.struct(
            F.when(x["start_date"] > acc["a"], x["end_date"]).otherwise(acc["a"]).alias("a"),
            F.concat(acc["list"], F.array(
                F.when(x["start_date"] > acc["a"], x["end_date"]).otherwise(acc["a"]))).alias("list")))
    # Each spell carries its anchor and the next start, so that nothing but the spell is repeated.
    walked = per_student.select(
        "student_id", "s", anchors["list"].alias("anchor"),
        F.slice(F.transform("s", lambda x: x["start_date"]), F.lit(2), F.size("s")).alias("next"))
    exploded = (walked.select("student_id", F.explode(F.arrays_zip("s", "anchor", "next")).alias("z"))
                .select("student_id", F.col("z.s").alias("x"), "z.anchor", "z.next"))
    end = F.col("x.end_date")
    withdrew = (F.col("next").isNull() | (F.datediff("next", end) > gap)) & (end >= F.col("anchor"))
    status = F.when(F.col("x.status") == "T/W",
                    F.when(withdrew, "Withdrew").otherwise("Transferred out")).otherwise(F.col("x.status"))
    return exploded.select("student_id", *[F.col(f"x.{c}").alias(c) for c in key + rest
                                           if c != "status"], status.alias("status"))


def resolve_departures(detail: DataFrame, colleges: DataFrame, degrees: DataFrame,
                       gap: int = GAP_DAYS) -> DataFrame:
    return resolve_departures_of(newest_spells(detail, colleges, degrees, gap), gap).select(
        "student_id", "college", "spell_no", "start_date", "end_date", "status")


def contact_ids(contacts: DataFrame) -> DataFrame:
    """Student id → contact id (greatest id when a person has several contacts)."""
    return (contacts.where(not_blank("network_student_id__c"))
            .groupBy(F.col("network_student_id__c").alias("student_id"))
            .agg(F.max("id").alias("contact_id")))


def account_ids(accounts: DataFrame) -> DataFrame:
    """ncesid → account id (greatest id on repeats)."""
    return (accounts.where(not_blank("ncesid__c"))
            .groupBy(F.col("ncesid__c").alias("ncesid"))
            .agg(F.max("id").alias("account_id")))


def crm_id_lookup(detail: DataFrame, contacts: DataFrame, accounts: DataFrame,
                  colleges: DataFrame) -> DataFrame:
    pairs = (newest(detail).where(F.col("record_found_y_n") == "Y")
             .select(drop_trailing_underscore("your_unique_identifier").alias("student_id"),
                    "college_code_branch")
             .distinct())
    return (resolve_keys(pairs, colleges).join(contact_ids(contacts), "student_id", "left")
            .join(account_ids(accounts), "ncesid", "left")
            .select("student_id", "college_code_branch",
                    F.coalesce("contact_id", F.lit("N/A")).alias("contact_id"), "ncesid",
                    F.coalesce("account_id", F.lit("N/A")).alias("account_id")))


def unlinked_students(detail: DataFrame, contacts: DataFrame) -> DataFrame:
    """Students of the newest extract without a CRM contact, as their last found line names them."""
    hs4 = F.col("r.high_school_grad_date").substr(1, 4)
    last = (newest(detail).where(F.col("record_found_y_n") == "Y")
            .groupBy(drop_trailing_underscore("your_unique_identifier").alias("student_id"))
            .agg(F.max_by(F.struct("first_name", "last_name", "high_school_grad_date"), F.struct("extract_file", "line_no")).alias("r")))
    return last.join(contact_ids(contacts), "student_id", "left_anti").select(
        "student_id", "r.first_name", "r.last_name", F.when(hs4.rlike(r"^[0-9]{4}$"), hs4.cast("int")).alias("hs_class"))


IMPORT_COLUMNS = [
    "student_id", "last_name", "first_name", "hs_class", "college_nces_id", "college_name",
    "student__c", "college__c", "start_date__c", "end_date__c", "status__c", "degree_type__c",
    "data_source__c", "date_last_verified__c", "degree_text__c", "major_text__c",
    "enrollment_status__c",
]


def import_extract(detail: DataFrame, colleges: DataFrame, degrees: DataFrame,
                   contacts: DataFrame, accounts: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """CRM-shaped spells of the newest extract with CRM ids, status and degree type."""
    spells = resolve_departures_of(newest_spells(detail, colleges, degrees, gap), gap)
    out = (spells.withColumnRenamed("status", "final_status")
           .join(contact_ids(contacts), "student_id", "left")
           .join(account_ids(accounts).withColumnRenamed("ncesid", "first_nces"),
                 F.col("first.ncesid") == F.col("first_nces"), "left"))
    return out.select(
        "student_id",
        title_case("first.last_name").alias("last_name"),
        title_case("first.first_name").alias("first_name"),
        F.col("first.high_school_grad_date").substr(1, 4).alias("hs_class"),
        F.col("college").alias("college_nces_id"),
        F.col("first.college_name").alias("college_name"),
        F.coalesce("contact_id", F.lit("N/A")).alias("student__c"),
        F.coalesce("account_id", F.lit("N/A")).alias("college__c"),
        F.col("start_date").alias("start_date__c"),
        F.when(F.col("final_status") != "Attending", F.col("end_date")).alias("end_date__c"),
        F.col("final_status").alias("status__c"),
        F.col("degree_type").alias("degree_type__c"),
        F.lit("NSC").alias("data_source__c"),
        F.col("as_of").alias("date_last_verified__c"),
        F.col("degree_title").alias("degree_text__c"),
        F.col("major").alias("major_text__c"),
        F.col("status_code").alias("enrollment_status__c"))


def write_lookup_gaps(detail: DataFrame, colleges: DataFrame, degrees: DataFrame, folder: str) -> tuple[int, int]:
    """Write the missing degree titles and colleges as CSV files for the lookup owners.

    Returns the number of rows in each; both are zero when the import may run.
    """
    from ..sources.sinks import write_single_csv
    titles = missing_degree_titles(detail, degrees).orderBy("degree_title")
    codes = missing_colleges(detail, colleges).orderBy("college_code_branch")
    write_single_csv(titles, folder, "missing_degree_titles.csv")
    write_single_csv(codes, folder, "missing_colleges.csv")
    return titles.count(), codes.count()


def write_import(detail: DataFrame, colleges: DataFrame, degrees: DataFrame, contacts: DataFrame,
                 accounts: DataFrame, folder: str, run_date: str, gap: int = GAP_DAYS) -> str:
    """Validate the lookups, then write the import as one CSV file named with the run date.

    Raises ``IncompleteLookup`` before writing anything when the newest
    extract needs degree titles or colleges the lookups lack.
    """
    from ..sources.sinks import write_single_csv
    check_lookups(detail, colleges, degrees)
    spells = import_extract(detail, colleges, degrees, contacts, accounts, gap)
    return write_single_csv(spells, folder, f"import_{run_date}.csv", ["student_id", "college_nces_id", "start_date__c"])
