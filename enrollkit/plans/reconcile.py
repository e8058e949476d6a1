"""Reconcile imported spells with the CRM's enrollment records.

Pairs are formed within (contact, college) blocks and labelled with the first
of seventeen ranked rules they meet. Assignment is one-to-one and greedy: in
rule order, later incoming rows first, later CRM rows first, a pair is taken
when both rows are still free. That loop is sequential only inside a block,
so each block's few candidate pairs are folded with ``aggregate`` after one
shuffle on the block key. Everything the reconciliation emits derives from
the resulting match table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import check_degree_matched, check_degree_crm_only
from ..sources.sinks import PARTS, upsert, upsert_parts
from .crm import warning_parts

NEAR_LOW, NEAR_HIGH = -60, 131
GUARD_DAYS = 180
NO_ID = "N/A"

# Rule numbers and the names of the reconciliation cases, in rule order.
RULE_NAMES = {
    1: "Perfect Match",
    2: "Perfect Match w Start +/- 60 days off",
    3: "Graduation match chg end dates",
    4: "Unexpected graduation (had different status)",
    5: "Attending match chg end dates",
    6: "T/W match chg end dates",
    7: "Attending but DB had DNM/Matriculating",
    8: "Graduation not confirmed (Attending)",
    9: "Attending but DB had T/W",
    10: "Graduation not confirmed (T/W)",
    11: "Unreported left college (was Attending)",
    12: "Trans/Withd but DB had DNM/Matriculating",
    13: "(Error) Student-College-Start Match (unspecified)",
    14: "Status matches, but different start dates",
    15: "Graduation not confirmed and diff start ds",
    16: "Unexpected graduation w diff start ds",
    17: "Non-grad Student-College Match w diff start & status",
    18: "(NSC only) New attending enrollment",
    19: "(NSC only) New graduated enrollment",
    20: "(NSC only) New transferred out enrollment",
    21: "(NSC only) New withdrew enrollment",
    22: "(DB Only) Employment",
    23: "(DB Only) Trade/Vocational",
    24: "(DB Only) Certificate",
    25: "(DB Only) Attending",
    26: "(DB Only) Withdrew",
    27: "(DB Only) Transferred out",
    28: "(DB Only) Graduated",
    29: "(DB Only) Matriculating",
    30: "(DB Only) <empty status>",
    31: "(DB Only) Did not matriculate",
    32: "(DB Only) unmatched",
}
INSERT_RULES = {"Attending": 18, "Graduated": 19, "Transferred out": 20, "Withdrew": 21}
CRM_SIDE_RULES = {7, 8, 9, 10, 12, 15}
GUARDED_RULES = {14, 15, 16, 17}
DEGREE_FLAG_RULES = {1, 2, 3, 5, 6}
TW = ["Transferred out", "Withdrew"]
MATRICULATION = ["Matriculating", "Did not matriculate"]

INCOMING_FIELDS = ["student_id", "student__c", "college__c", "college_name", "start_date__c",
                   "end_date__c", "date_last_verified__c", "status__c", "degree_type__c",
                   "data_source__c", "degree_text__c", "major_text__c", "enrollment_status__c"]


def incoming_rows(imported: DataFrame) -> DataFrame:
    """Imported spells with their rank in input order within the (student, college) block
    and a unique row id built from it."""
    order = ["start_date__c", F.col("end_date__c").asc_nulls_first(), "status__c", "degree_type__c",
             "degree_text__c", "major_text__c"]
    w = Window.partitionBy("student_id", "college_nces_id").orderBy(*order)
    ranked = imported.withColumn("in_rank", F.row_number().over(w))
    return ranked.withColumn("in_row", F.concat_ws("|", "student_id", "college_nces_id",
                                                    F.col("in_rank").cast("string")))


def existing_rows(enrollments: DataFrame) -> DataFrame:
    """CRM enrollments with blank status and degree type as NULL."""
    blank_null = lambda c: F.when(F.trim(F.col(c)) != "", F.col(c))
    return (enrollments.withColumn("status__c", blank_null("status__c"))
            .withColumn("degree_type__c", blank_null("degree_type__c")))


def _rule(i: str = "i", d: str = "d") -> Column:
    ist, dst = F.col(f"{i}.status__c"), F.col(f"{d}.status__c")
    istart, dstart = F.col(f"{i}.start_date__c"), F.col(f"{d}.start_date__c")
    diff = F.datediff(dstart, istart)
    near = dstart.isNotNull() & (diff > NEAR_LOW) & (diff < NEAR_HIGH)
    same_status = ist == dst
    same_end = F.col(f"{i}.end_date__c").eqNullSafe(F.col(f"{d}.end_date__c"))
    i_tw, d_tw = ist.isin(TW), dst.isin(TW)
    d_m = dst.isin(MATRICULATION)
    return (F.when((istart == dstart) & same_end & same_status, 1)
            .when(near & same_end & same_status, 2)
            .when(near & (ist == "Graduated") & (dst == "Graduated"), 3)
            .when(near & (ist == "Graduated"), 4)
            .when(near & (ist == "Attending") & (dst == "Attending"), 5)
            .when(near & i_tw & d_tw, 6)
            .when(near & (ist == "Attending") & d_m, 7)
            .when(near & (ist == "Attending") & (dst == "Graduated"), 8)
            .when(near & (ist == "Attending") & d_tw, 9)
            .when(near & i_tw & (dst == "Graduated"), 10)
            .when(near & i_tw & (dst == "Attending"), 11)
            .when(near & i_tw & d_m, 12)
            .when(near, 13)
            .when(F.coalesce(same_status, F.lit(False)), 14)
            .when(dst == "Graduated", 15)
            .when(ist == "Graduated", 16)
            .otherwise(17))


def candidate_pairs(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Every (incoming, CRM) pair of one contact and college, labelled by its first rule.

    Rows without a resolved contact or college ('N/A') never pair.
    """
    i = incoming.where((F.col("student__c") != NO_ID) & (F.col("college__c") != NO_ID)).alias("i")
    d = existing.alias("d")
    j = i.join(d, (F.col("i.student__c") == F.col("d.student__c"))
               & (F.col("i.college__c") == F.col("d.college__c")))
    return j.select(F.col("i.student__c").alias("student__c"), F.col("i.college__c").alias("college__c"),
                    F.col("i.in_row").alias("in_row"), F.col("i.in_rank").alias("in_rank"),
                    F.col("d.id").alias("db_id"), _rule().alias("rule"))


#: Candidate pairs of a block up to which it is folded in one array, and up to which one task walks through it.
BLOCK_LIMIT, WALK_LIMIT = 10_000, 5_000_000


def greedy_match(pairs: DataFrame, block_limit: int = BLOCK_LIMIT, walk_limit: int = WALK_LIMIT) -> DataFrame:
    """One-to-one assignment per (contact, college) block in rule order, later rows first.

    Blocks of up to ``block_limit`` candidate pairs (all real ones) are folded
    in one array each, and blocks of up to ``walk_limit`` (some two thousand rows
    on both sides) walked through in one pass, whatever their dates. Still larger
    blocks take the distributed rounds, which give the same assignment without
    gathering the block.
    """
    block = ["student__c", "college__c"]
    sizes = pairs.groupBy(*block).agg(F.count(F.lit(1)).alias("_pairs"))
    sized = pairs.join(sizes, block)
    small = _fold_match(sized.where(F.col("_pairs") <= block_limit).drop("_pairs"))
    large = sized.where(F.col("_pairs") > block_limit)
    if large.isEmpty():
        return small
    walked = (large.where(F.col("_pairs") <= walk_limit).select(*block, "rule", "in_rank", "in_row", "db_id")
              .groupBy(*block).applyInArrow(_walk, "student__c string, college__c string, rule int, in_row string, db_id string"))
    matches = small.unionByName(walked)
    huge = large.where(F.col("_pairs") > walk_limit).drop("_pairs")
    return matches if huge.isEmpty() else matches.unionByName(_dominance_rounds(huge))


def _walk(block: pa.Table) -> pa.Table:
    """The greedy assignment of one block: each pair in order, if both its rows are still free."""
    ordered = block.sort_by([("rule", "ascending"), ("in_rank", "descending"), ("in_row", "descending"), ("db_id", "descending")])
    rows, records = (ordered[c].combine_chunks().dictionary_encode().indices.to_pylist() for c in ("in_row", "db_id"))
    used_rows, used_records, taken = set(), set(), []
    for place, (row, record) in enumerate(zip(rows, records)):
        if row not in used_rows and record not in used_records:
            used_rows.add(row)
            used_records.add(record)
            taken.append(place)
    return ordered.take(taken).select(["student__c", "college__c", "rule", "in_row", "db_id"])


def _dominance_rounds(pairs: DataFrame) -> DataFrame:
    """Greedy assignment by rounds, the rows it uses being dropped after each.

    A round accepts every pair that comes first both among the remaining pairs of its
    incoming row and among those of its CRM row. With a strict order on pairs this is
    exactly the greedy result. Where rows on both sides all pair with each other under
    their best rule (many alike spells of one student), greedy takes the latest with the
    latest, the next with the next and so on: those are numbered and accepted at once.
    """
    block = ["student__c", "college__c"]
    latest = [F.desc("in_rank"), F.desc("in_row")]
    remaining = pairs.select(*block, "rule", "in_rank", "in_row", "db_id")
    taken = None
    while not remaining.isEmpty():
        # The best rule of each incoming row, with a digest of its partners and the last of them.
        wants = (remaining.groupBy(*block, "in_row", "in_rank", "rule")
                 .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("db_id")).alias("partners"),
                      F.max("db_id").alias("last"))
                 .groupBy(*block, "in_row", "in_rank")
                 .agg(F.min(F.struct("rule", "n", "partners", "last")).alias("want")))
        wanted = remaining.select("rule", "in_rank", "in_row", "db_id").join(wants.select("in_row", "want"), "in_row")
        best = (wanted.groupBy("db_id", "rule")
                .agg(F.min("want").alias("low"), F.max("want").alias("high"),
                     F.max(F.struct("in_rank", "in_row")).alias("first"))
                .groupBy("db_id").agg(F.min(F.struct("rule", "low", "high", "first")).alias("b")))
        alike = (F.col("b.low") == F.col("b.high")) & (F.col("b.low.rule") == F.col("b.rule"))
        offers = best.select("db_id", F.when(alike, F.col("b.low")).alias("shared"), F.col("b.first.in_row").alias("first"))
        whole = (wanted.where(F.col("rule") == F.col("want.rule")).join(offers, "db_id")
                 .groupBy("in_row").agg(F.bool_and(F.col("want").eqNullSafe(F.col("shared"))).alias("whole")))
        sides = wants.join(whole, "in_row")
        spells = sides.where("whole").withColumn("k", F.row_number().over(Window.partitionBy("want").orderBy(*latest)))
        records = offers.where(F.col("shared").isNotNull()).select(
            "db_id", F.col("shared").alias("want"),
            F.row_number().over(Window.partitionBy("shared").orderBy(F.desc("db_id"))).alias("k"))
        columns = [*block, F.col("want.rule").alias("rule"), "in_row", "db_id"]
        mutual = sides.where("not whole").join(
            offers, (F.col("want.last") == F.col("db_id")) & (F.col("first") == F.col("in_row")))
        won = (spells.join(records, ["want", "k"]).select(*columns)
               .unionByName(mutual.select(*columns)).checkpoint(eager=True))
        taken = won if taken is None else taken.unionByName(won)
        remaining = (remaining.join(won.select("in_row"), "in_row", "left_anti")
                     .join(won.select("db_id"), "db_id", "left_anti").checkpoint(eager=True))
    return taken


def _fold_match(pairs: DataFrame) -> DataFrame:
    """The greedy assignment as one fold per (contact, college) block."""
    cand = F.struct(F.col("rule"), (-F.col("in_rank")).alias("neg_in"),
                     F.col("db_id").alias("db_id"), F.col("in_row").alias("in_row"))
    blocks = (pairs.groupBy("student__c", "college__c")
              .agg(F.collect_list(cand).alias("c")))
    start = F.struct(F.array().cast("array<string>").alias("ins"),
                     F.array().cast("array<string>").alias("dbs"),
                     F.array().cast(
                         "array<struct<rule:int,in_row:string,db_id:string>>").alias("taken"))

    def step(acc, x):
        free = ~F.array_contains(acc["ins"], x["in_row"]) & ~F.array_contains(acc["dbs"], x["db_id"])
        return F.when(free, F.struct(
            F.concat(acc["ins"], F.array(x["in_row"])).alias("ins"),
            F.concat(acc["dbs"], F.array(x["db_id"])).alias("dbs"),
            F.concat(acc["taken"], F.array(F.struct(x["rule"].alias("rule"), x["in_row"].alias("in_row"),
                                                    x["db_id"].alias("db_id")))).alias("taken"))
        ).otherwise(acc)

    # rule ascending, then later incoming rows first, then later CRM rows (greater id) first
    ordered = F.array_sort(
        "c", lambda a, b: F.when(a["rule"] != b["rule"], a["rule"] - b["rule"])
        .when(a["neg_in"] != b["neg_in"], a["neg_in"] - b["neg_in"])
        .when(a["db_id"] > b["db_id"], -1).when(a["db_id"] < b["db_id"], 1).otherwise(0))
    folded = blocks.select("student__c", "college__c",
                           F.aggregate(ordered, start, step)["taken"].alias("taken"))
    return (folded.select("student__c", "college__c", F.explode("taken").alias("m"))
            .select("student__c", "college__c", F.col("m.rule").alias("rule"),
                    F.col("m.in_row").alias("in_row"), F.col("m.db_id").alias("db_id")))


def _fmt(c: Column, pattern: str) -> Column:
    return F.date_format(c, pattern)


def _dates_phrase(show_status: bool) -> Column:
    db = F.concat(F.coalesce(_fmt(F.col("d.start_date__c"), "MM/dd/yy-"), F.lit("<unknown>-")),
                  F.coalesce(_fmt(F.col("d.end_date__c"), "MM/dd/yy"), F.lit("present")))
    nsc = F.concat(F.coalesce(_fmt(F.col("i.start_date__c"), "MM/dd/yy-"), F.lit("<unknown>-")),
                   F.coalesce(_fmt(F.col("i.end_date__c"), "MM/dd/yy"), F.lit("present")))
    if show_status:
        db = F.concat(F.coalesce(F.col("d.status__c"), F.lit("<unknown>")), F.lit(" "), db)
        nsc = F.concat(F.col("i.status__c"), F.lit(" "), nsc)
    return F.concat(F.lit("Database has "), db, F.lit(" and NSC has "), nsc)


def matched_frame(matches: DataFrame, incoming: DataFrame, existing: DataFrame,
                  accounts: DataFrame) -> DataFrame:
    acc = accounts.select(F.col("id").alias("acc_id"), F.col("name").alias("acc_name"),
                          F.col("college_type__c").alias("acc_type"))
    return (matches.alias("m")
            .join(incoming.alias("i"), F.col("m.in_row") == F.col("i.in_row"))
            .join(existing.alias("d"), F.col("m.db_id") == F.col("d.id"))
            .join(acc.alias("a"), F.col("m.college__c") == F.col("a.acc_id"), "left"))


def survivorship(frame: DataFrame) -> DataFrame:
    """Updates of matched CRM records: which side wins each field, per rule."""
    rule = F.col("m.rule")
    crm_side = rule.isin(list(CRM_SIDE_RULES))
    guarded = rule.isin(list(GUARDED_RULES))
    guard_keep = F.col("d.start_date__c").isNotNull() & \
        (F.datediff("i.start_date__c", "d.start_date__c") > GUARD_DAYS)
    start = F.when(guarded & guard_keep, F.col("d.start_date__c")).otherwise(F.col("i.start_date__c"))
    end = F.when(crm_side & (rule != 10), F.col("d.end_date__c")).otherwise(F.col("i.end_date__c"))
    verified = F.when(crm_side, F.col("d.date_last_verified__c")).otherwise(F.col("i.date_last_verified__c"))
    status = F.when(crm_side, F.col("d.status__c")).otherwise(F.col("i.status__c"))
    source = F.when(crm_side, F.when(F.col("d.data_source__c") == "Transcript/Grade Report",
                                     F.col("d.data_source__c")).otherwise(F.lit("Coordinator Verified"))
                    ).otherwise(F.col("i.data_source__c"))
    nonblank = lambda c: F.when(F.trim(F.col(c)) != "", F.col(c))
    degree = check_degree_matched(F.col("d.degree_type__c"), F.col("i.degree_type__c"), F.col("a.acc_type"))
    return frame.where(rule != 13).select(
        F.col("d.id").alias("id"), start.alias("start_date__c"), end.alias("end_date__c"),
        verified.alias("date_last_verified__c"), status.alias("status__c"),
        degree.alias("degree_type__c"), source.alias("data_source__c"),
        F.coalesce(nonblank("i.degree_text__c"), F.col("d.degree_text__c")).alias("degree_text__c"),
        F.coalesce(nonblank("i.major_text__c"), F.col("d.major_text__c")).alias("major_text__c"),
        F.col("m.in_row").alias("in_row"), rule.alias("rule"))


def review_flags(frame: DataFrame) -> DataFrame:
    """Review text per matched pair, prefixed <Changed> or <Not changed>."""
    rule = F.col("m.rule")
    college = F.coalesce(F.col("a.acc_name"), F.lit("<unknown college>"))
    start_mon = _fmt(F.col("i.start_date__c"), " (MMM yyyy 'start')")
    degree = check_degree_matched(F.col("d.degree_type__c"), F.col("i.degree_type__c"), F.col("a.acc_type"))
    db_status = F.coalesce(F.col("d.status__c"), F.lit("<unknown>"))
    degree_changed = (F.col("d.degree_type__c").isNotNull() & (F.col("d.degree_type__c") != "")
                      & ~degree.eqNullSafe(F.col("d.degree_type__c")))
    text = (
        F.when(rule.isin(list(DEGREE_FLAG_RULES)),
               F.when(degree_changed, F.concat(F.lit("<Changed>Changed enrollment type from "),
                                               F.col("d.degree_type__c"), F.lit(" to "), degree,
                                               F.lit(": "), college, start_mon)))
        .when(rule == 4, F.concat(F.lit("<Changed>New unreported graduation (was "), db_status,
                                  F.lit("): "), college,
                                  F.coalesce(_fmt(F.col("i.end_date__c"), " (MMM yyyy)"), F.lit("")))
              )
        .when(rule == 7, F.concat(F.lit("<Not changed>NSC indicates actually enrolled (currently "),
                                  db_status, F.lit("): "), college, start_mon))
        .when(rule == 8, F.concat(F.lit("<Not changed>Graduation not confirmed (Attending in NSC): "),
                                  college, start_mon))
        .when(rule == 9, F.concat(F.lit("<Not changed>NSC indicates still attending (currently "),
                                  db_status, F.lit("): "), college,
                                  _fmt(F.col("i.start_date__c"), " (MMM yyyy 'start'"),
                                  F.coalesce(_fmt(F.col("d.end_date__c"), " 'currently' MM/dd/yyyy 'end)'"),
                                             F.lit(")"))))
        .when(rule == 10, F.concat(F.lit("<Not changed>Graduation not confirmed ("),
                                   F.col("i.status__c"), F.lit(" in NSC): "), college, start_mon))
        .when(rule == 11, F.concat(F.lit("<Changed>New unreported left college: "), college, start_mon))
        .when(rule == 12, F.concat(F.lit("<Not changed>NSC indicates actually enrolled then withdrew (currently "),
                                   db_status, F.lit("): "), college, start_mon))
        .when(rule == 14, F.when(F.col("d.start_date__c").isNotNull(),
                                 F.concat(F.lit("<Changed>Date discrepancy ("), _dates_phrase(False),
                                          F.lit("): "), college)))
        .when(rule == 15, F.concat(F.lit("<Not changed>Graduation not confirmed (NSC has "),
                                   F.col("i.status__c"), F.lit(") and date discrepancy ("),
                                   _dates_phrase(False), F.lit("): "), college))
        .when(rule == 16, F.concat(F.lit("<Changed>New unreported graduation (was "), db_status,
                                   F.lit(") and date discrepancy ("), _dates_phrase(False),
                                   F.lit("): "), college))
        .when(rule == 17, F.concat(F.lit("<Changed>Discrepancies ("), _dates_phrase(True), F.lit("): "),
                                   college)))
    return frame.select(F.col("i.student_id").alias("student_id"), F.col("m.student__c").alias("student__c"),
                        text.alias("flag"), rule.alias("rule"), F.col("m.in_row").alias("in_row"),
                        F.col("d.id").alias("db_id")).where(F.col("flag").isNotNull())


def new_enrollments(incoming: DataFrame, matches: DataFrame) -> DataFrame:
    """Incoming spells no rule claimed: inserts with an <Added> flag."""
    left = incoming.join(matches.select("in_row"), "in_row", "left_anti")
    rule = F.create_map(*[F.lit(x) for kv in INSERT_RULES.items() for x in kv])[F.col("status__c")]
    return (left.withColumn("rule", rule).where(F.col("rule").isNotNull())
            .withColumn("flag", F.concat(F.lit("<Added>NSC indicates previously unreported enrollment ("),
                                         F.col("status__c"), F.lit("): "),
                                         _fmt(F.col("start_date__c"), " (MMM yyyy 'start')"))))


CRM_ONLY_IGNORED_TYPES = ["Employment", "Trade/Vocational", "Certificate"]
CRM_ONLY_UNCONFIRMED = ["Attending", "Withdrew", "Transferred out", "Graduated"]


def case_names() -> Column:
    """The name of the case in column ``rule``."""
    return F.create_map(*[F.lit(x) for kv in RULE_NAMES.items() for x in kv])[F.col("rule")]


UPDATED = ["start_date__c", "end_date__c", "date_last_verified__c", "status__c", "degree_type__c", "data_source__c",
           "degree_text__c", "major_text__c"]
CRM_ONLY_COLUMNS = ["id", "student__c", "college__c", "status__c", "degree_type__c", "start_date__c", "end_date__c", "rule",
                    "checked_degree_type", "flag", "case_name"]


def classify_crm_only(existing: DataFrame, matches: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """All CRM enrollments that no imported spell matched, of students outside the extract too.

    Ten ordered rules: employment, trade and certificate records are ignored;
    Attending, Withdrew, Transferred out and Graduated are flagged as not
    confirmed; those and Matriculating or blank-status records get the degree
    check and the quality warnings; Did not matriculate is ignored; any other
    status stays unmatched.
    """
    acc = accounts.select(F.col("id").alias("college__c"), F.col("name").alias("acc_name"),
                          F.col("college_type__c").alias("acc_type"))
    left = (existing.join(matches.select(F.col("db_id").alias("id")), "id", "left_anti")
            .join(acc, "college__c", "left"))
    status = F.col("status__c")
    number = {name.removeprefix("(DB Only) "): rule for rule, name in RULE_NAMES.items()}
    rule = F.when(F.lit(False), 0)
    for kind in CRM_ONLY_IGNORED_TYPES:
        rule = rule.when(F.col("degree_type__c") == kind, number[kind])
    for kind in [*CRM_ONLY_UNCONFIRMED, "Matriculating", "Did not matriculate"]:
        rule = rule.when(status == kind, number[kind])
    rule = rule.when(status.isNull(), number["<empty status>"]).otherwise(number["unmatched"])
    checked = check_degree_crm_only("degree_type__c", "acc_type")
    parts = F.concat_ws(", ", *warning_parts("degree_type__c", checked, as_of))
    reviewed = status.isin(CRM_ONLY_UNCONFIRMED) | (status == "Matriculating") | status.isNull()
    active = ~F.coalesce(F.col("degree_type__c").isin(CRM_ONLY_IGNORED_TYPES), F.lit(False)) & reviewed
    unconfirmed = F.when(status.isin(CRM_ONLY_UNCONFIRMED),
                         F.concat(F.lit("<Warning>"), status, F.lit(" enrollment not confirmed by NSC")))
    body = F.when(unconfirmed.isNotNull() & (parts != ""), F.concat(unconfirmed, F.lit(" and "), parts)) \
        .when(unconfirmed.isNotNull(), unconfirmed) \
        .when(parts != "", F.concat(F.lit("<Warning>"), parts))
    flag = F.when(active & body.isNotNull(),
                  F.concat(body, F.lit(": "), F.coalesce(F.col("acc_name"), F.lit("<unknown college>")),
                           F.coalesce(_fmt(F.col("start_date__c"), " (MMM yyyy 'start')"), F.lit(""))))
    return left.select("id", "student__c", "college__c", *UPDATED, rule.alias("rule"),
                       F.when(active, checked).otherwise(F.col("degree_type__c")).alias("checked_degree_type"),
                       flag.alias("flag")).withColumn("case_name", case_names())


def reconcile(imported: DataFrame, enrollments: DataFrame, accounts: DataFrame,
              as_of: str) -> dict[str, DataFrame]:
    """All outputs of one reconciliation run, derived from one checkpointed match table."""
    # The imported spells feed the pairs, the inserts, the flags and the
    # intensity codes; cut their lineage once instead of rebuilding the import.
    incoming = incoming_rows(imported).checkpoint(eager=True)
    existing = existing_rows(enrollments)
    pairs = candidate_pairs(incoming, existing).checkpoint(eager=True)
    matches = greedy_match(pairs).checkpoint(eager=True)
    frame = matched_frame(matches, incoming, existing, accounts)
    updates = survivorship(frame)
    unreported = new_enrollments(incoming, matches)
    known = (F.col("student__c") != NO_ID) & (F.col("college__c") != NO_ID)
    inserts = unreported.where(known)
    crm_only = classify_crm_only(existing, matches, accounts, as_of).checkpoint(eager=True)
    crm_updates = (crm_only.where(~F.col("checked_degree_type").eqNullSafe(F.col("degree_type__c")))
                   .withColumn("degree_type__c", F.col("checked_degree_type")).select("id", *UPDATED, "rule"))
    flags = (review_flags(frame).select("student_id", "student__c", "flag", "rule", "in_row")
             .unionByName(unreported.select("student_id", "student__c", "flag", "rule", "in_row"))
             .unionByName(crm_only.where(F.col("flag").isNotNull())
                          .select(F.lit(None).cast("string").alias("student_id"), "student__c", "flag",
                                  "rule", F.col("id").alias("in_row"))))
    counts = (matches.select("rule").unionByName(unreported.select("rule")).unionByName(crm_only.select("rule"))
              .groupBy("rule").count()
              .select(case_names().alias("case_name"), "rule", F.col("count").alias("matches"))
              .orderBy(F.desc("matches"), "rule"))
    return {"pairs": pairs, "matches": matches, "updates": updates, "inserts": inserts,
            "flags": flags, "crm_only": crm_only.select(*CRM_ONLY_COLUMNS), "crm_updates": crm_updates, "rule_counts": counts,
            "unmatched_incoming": unreported.where(~known), "incoming": incoming}


def decisions(run: dict[str, DataFrame]) -> DataFrame:
    """All outputs of a run as one long table; ``kind`` says which a row belongs to.

    ``match``: a spell and the CRM enrollment it was paired with; ``update`` and ``insert``:
    what the CRM should hold, updates with the corrected degree types of enrollments
    without a spell; ``unmatched_incoming``: new spells whose student or college has no
    CRM id; ``crm_only``: CRM enrollments without a spell; ``flag``: texts for review;
    ``rule_count``: rows per case, in ``n``.
    """
    fields = ["in_row", "id", "rule", "student__c", "college__c", *UPDATED, "flag"]
    rules = run["matches"].select("in_row", F.col("db_id").alias("id"), "rule")
    parts = {"match": rules, "update": run["updates"].unionByName(run["crm_updates"], allowMissingColumns=True), "insert": run["inserts"],
             "unmatched_incoming": run["unmatched_incoming"], "crm_only": run["crm_only"], "flag": run["flags"],
             "rule_count": run["rule_counts"].withColumn("n", F.col("matches"))}
    out = None
    for kind, df in parts.items():
        part = df.select(F.lit(kind).alias("kind"), *[c for c in [*fields, "n"] if c in df.columns])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.withColumn("case_name", case_names())


def rollup_flags(flags: DataFrame) -> DataFrame:
    """One review row per student, flag texts joined by '; ' in match order: by rule, later spells first."""
    key = F.when(F.col("student__c") != NO_ID, F.col("student__c")).otherwise(F.col("student_id"))
    rank = F.substring_index("in_row", "|", -1).try_cast("int")
    return (flags.withColumn("student", key).withColumn("later", -rank)
            .groupBy("student")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rule", "later", "in_row", "flag"))),
                                          lambda s: s["flag"]), "; ").alias("flags"),
                 F.count(F.lit(1)).alias("n_flags")))


def apply_changes(enrollments: DataFrame, updates: DataFrame, crm_updates: DataFrame,
                  inserts: DataFrame) -> DataFrame:
    """The CRM enrollment table after the reconciliation's updates and inserts."""
    changes = updates.select("id", *UPDATED).unionByName(crm_updates.select("id", *UPDATED))
    merged = upsert(enrollments, changes, "id")
    new = inserts.select(F.concat(F.lit("new:"), F.col("in_row")).alias("id"), "student__c", "college__c", *UPDATED)
    return merged.unionByName(new, allowMissingColumns=True)


def apply_changes_to(path: str, updates: DataFrame, crm_updates: DataFrame, inserts: DataFrame, parts: int = PARTS) -> None:
    """Apply the changes to the enrollments at ``path``, a table divided by id; only parts with a changed id are rewritten."""
    upsert_parts(path, updates.select("id", *UPDATED).unionByName(crm_updates.select("id", *UPDATED)), "id", parts)
    upsert_parts(path, inserts.select(F.concat(F.lit("new:"), F.col("in_row")).alias("id"), "student__c", "college__c", *UPDATED), "id", parts)


def attach_intensity(updates: DataFrame, inserts: DataFrame, incoming: DataFrame) -> DataFrame:
    """The extract's enrollment status code on each update (by its incoming row) and insert."""
    codes = incoming.select("in_row", "enrollment_status__c")
    u = updates.join(codes, "in_row", "left").select(
        F.lit("update").alias("kind"), "id", "in_row", "status__c", "start_date__c", "end_date__c",
        "enrollment_status__c")
    i = inserts.select(F.lit("insert").alias("kind"), F.lit(None).cast("string").alias("id"), "in_row",
                       "status__c", "start_date__c", "end_date__c", "enrollment_status__c")
    return u.unionByName(i)
