"""Persistence panel: per student and check date, enrollment, attainment and projected rates.

Every step is keyed by contact id. The check dates are generated per contact
(about three a year), enrollments are joined on the contact with a date-range
condition, and all later windows group by contact, so one shuffle on the
contact key serves the whole panel. Contacts and enrollments grow with the
CRM, so they are merged by that key, never sent whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import is_aah, simple_college_type
from ..operators.spread import spread
from .crm import account_rates

REAL_STATUSES = ["Attending", "Graduated", "Withdrew", "Transferred out"]

# Degree types of CRM enrollments and the attainment tier each belongs to.
TIERS = {
    "Certificate": "trade",
    "Trade/Vocational": "trade",
    "Associate's": "two_year",
    "Associate's or Certificate (TBD)": "two_year",
    "Bachelor's": "four_year",
    "Master's": "masters",
}
TIER_NAMES = ["trade", "two_year", "four_year", "masters"]

# Status ranks, lowest to highest: enrolled and graduated per tier.
RANKS = [
    (1, "Trade/Vocational", "trade", "enrolled"),
    (2, "Trade Degree", "trade", "graduated"),
    (3, "Associate's", "two_year", "enrolled"),
    (4, "2yr Degree", "two_year", "graduated"),
    (5, "Bachelor's", "four_year", "enrolled"),
    (6, "4yr Degree", "four_year", "graduated"),
    (7, "Master's", "masters", "enrolled"),
    (8, "Grad Degree", "masters", "graduated"),
]


#: Contacts in one task; each has some 25 check dates.
TASK_CONTACTS = 20_000


def tier_of(degree_type: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in TIERS.items() for x in kv])
    return F.try_element_at(m, degree_type)


def check_dates(contacts: DataFrame, as_of: str) -> DataFrame:
    """Check dates Oct 15, Jan 20, Aug 31 from the class year through ``as_of``.

    ``i mod 3`` picks the date within academic year ``k = i div 3``; the
    semester is 2k+1 for October and 2k+2 for January and August.
    """
    y = F.col("hs_class__c")
    stop = F.lit(as_of).cast("date")
    n = (F.year(stop) - y + 1) * 3
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    k = (F.col("check_idx") / 3).cast("int")
    r = F.col("check_idx") % 3
    date = (F.when(r == 0, F.make_date(y + k, F.lit(10), F.lit(15)))
            .when(r == 1, F.make_date(y + k + 1, F.lit(1), F.lit(20)))
            .otherwise(F.make_date(y + k + 1, F.lit(8), F.lit(31))))
    people = contacts.where(y.isNotNull()).select("id", "hs_class__c")
    return (spread(people, ["id"], contacts.count(), TASK_CONTACTS)
            .select(F.col("id").alias("contact_id"), "hs_class__c", F.explode(idx).alias("check_idx"))
            .withColumn("check_date", date)
            .withColumn("semester", (F.when(r == 0, 2 * k + 1).otherwise(2 * k + 2)).cast("int"))
            .where(F.col("check_date") <= stop)
            .select("contact_id", F.col("check_idx").cast("int").alias("check_idx"), "check_date",
                    "semester"))


def _tier_columns(rows: DataFrame, tier: Column, college: str, order: str) -> list[Column]:
    return [F.max_by(F.when(tier == t, F.col(college)), F.when(tier == t, F.col(order))).alias(t)
            for t in TIER_NAMES]


def covering(checks: DataFrame, enrollments: DataFrame, how: str = "inner") -> DataFrame:
    """``checks`` with the enrollments of a real status that cover each date."""
    e = (enrollments.where(F.col("status__c").isin(REAL_STATUSES) & F.col("start_date__c").isNotNull())
         .select(F.col("student__c").alias("contact_id"), F.col("id").alias("enr_id"), "college__c",
                 "start_date__c", "end_date__c", tier_of(F.col("degree_type__c")).alias("tier")))
    cover = ((F.col("start_date__c") <= F.col("check_date"))
             & (F.col("end_date__c").isNull() | (F.col("check_date") <= F.col("end_date__c"))))
    return checks.join(e.hint("merge"), (checks.contact_id == e.contact_id) & cover, how).drop(e.contact_id)


def enrolled_on(checks: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Covering enrollments per check date: count and college per tier (greatest id wins)."""
    j = covering(checks, enrollments, "left")
    return (j.groupBy("contact_id", "check_idx", "check_date")
            .agg(F.count("enr_id").cast("int").alias("enrolled_count"),
                 *_tier_columns(j, F.col("tier"), "college__c", "enr_id")))


def graduated_by(checks: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Degrees held at each check date: college per tier (greatest id wins)."""
    g = (enrollments.where((F.col("status__c") == "Graduated") & F.col("end_date__c").isNotNull())
         .select(F.col("student__c").alias("contact_id"), F.col("id").alias("enr_id"), "college__c",
                 "end_date__c", tier_of(F.col("degree_type__c")).alias("tier")))
    j = checks.join(g.hint("merge"), (checks.contact_id == g.contact_id)
                    & (F.col("check_date") >= F.col("end_date__c")), "left").drop(g.contact_id)
    return (j.groupBy("contact_id", "check_idx", "check_date")
            .agg(*_tier_columns(j, F.col("tier"), "college__c", "enr_id")))


def _top(candidates: list[tuple[int, str, Column]]) -> tuple[Column, Column, Column]:
    """Highest rank whose college is present, with its label and college.

    ``greatest`` skips NULLs, and the label and college follow from the rank
    through plain ``when`` chains, so the projection stays in generated code.
    """
    rank = F.greatest(*[F.when(college.isNotNull(), F.lit(r)) for r, _, college in candidates])
    label, college = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r, name, col in candidates:
        label = F.when(rank == r, F.lit(name)).otherwise(label)
        college = F.when(rank == r, col).otherwise(college)
    return rank, label, college


def tier_sums(checks: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Enrollment and degree tiers of every check date from one range join.

    A CRM enrollment of the contact joins a check date when it covers it (a
    real status with a start on or before the date and no end before it) or
    when it is a graduation ended on or before the date. One aggregate then
    fills both the enrolled and the graduated tier columns.
    """
    e = enrollments.select(
        F.col("student__c").alias("e_contact"), F.col("id").alias("enr_id"), "college__c",
        "start_date__c", "end_date__c", "status__c", tier_of(F.col("degree_type__c")).alias("tier"))
    covers = (F.col("status__c").isin(REAL_STATUSES) & F.col("start_date__c").isNotNull()
              & (F.col("start_date__c") <= F.col("check_date"))
              & (F.col("end_date__c").isNull() | (F.col("check_date") <= F.col("end_date__c"))))
    holds = ((F.col("status__c") == "Graduated") & F.col("end_date__c").isNotNull()
             & (F.col("check_date") >= F.col("end_date__c")))
    j = (checks.join(e.hint("merge"), (F.col("contact_id") == F.col("e_contact")) & (covers | holds), "left")
         .withColumn("_covers", F.coalesce(covers, F.lit(False)))
         .withColumn("_holds", F.coalesce(holds, F.lit(False))))
    enrolled = [F.max_by(F.when(F.col("_covers") & (F.col("tier") == t), F.col("college__c")),
                         F.when(F.col("_covers") & (F.col("tier") == t), F.col("enr_id"))).alias(t)
                for t in TIER_NAMES]
    held = [F.max_by(F.when(F.col("_holds") & (F.col("tier") == t), F.col("college__c")),
                     F.when(F.col("_holds") & (F.col("tier") == t), F.col("enr_id"))).alias(f"grad_{t}")
            for t in TIER_NAMES]
    return (j.groupBy("contact_id", "check_idx", "check_date", "semester")
            .agg(F.count_if(F.col("_covers")).cast("int").alias("enrolled_count"), *enrolled, *held))


def attainment_panel(contacts: DataFrame, enrollments: DataFrame, as_of: str) -> DataFrame:
    """Per contact and check date: top status and degree with their colleges, flags."""
    people = contacts.select(F.col("id").alias("contact_id"), "hs_class__c", "high_school__c",
                             is_aah("ethnicity__c").alias("is_aah"))
    both = tier_sums(check_dates(contacts, as_of), enrollments)
    candidates = [(rank, label, F.col(tier) if kind == "enrolled" else F.col(f"grad_{tier}"))
                  for rank, label, tier, kind in RANKS]
    s_rank, s_label, s_college = _top(candidates)
    d_rank, d_label, d_college = _top([c for c in candidates if c[0] % 2 == 0])
    last = Window.partitionBy("contact_id").orderBy("check_idx").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    panel = both.select(
        "contact_id", "check_idx", "check_date", "semester", "enrolled_count",
        *TIER_NAMES, *[f"grad_{t}" for t in TIER_NAMES],
        s_rank.alias("status_rank"), s_label.alias("status"), s_college.alias("college"),
        d_rank.alias("degree_rank"), d_label.alias("degree_status"), d_college.alias("degree_college"))
    panel = (panel.withColumn("in_college", F.coalesce(F.col("status_rank") >= 3, F.lit(False)))
             .withColumn("in_college_4yr", F.coalesce(F.col("status_rank") >= 5, F.lit(False)))
             .withColumn("has_grad_4yr", F.last("grad_four_year").over(last).isNotNull())
             .withColumn("has_grad_2yr", F.last("grad_two_year").over(last).isNotNull())
             .withColumn("has_trade", F.last("grad_trade").over(last).isNotNull()))
    return panel.join(people.hint("merge"), "contact_id")


PANEL_COLUMNS = ["contact_id", "hs_class__c", "high_school__c", "is_aah", "check_idx", "check_date",
                 "semester", "enrolled_count", "status_rank", "status", "college", "degree_rank",
                 "degree_status", "degree_college", "in_college", "in_college_4yr", "has_grad_4yr",
                 "has_grad_2yr", "has_trade"]


def _semester_through(idx: Column) -> Column:
    """Check index → semesters completed (index -1 means none)."""
    return (F.when(idx < 0, 0)
            .otherwise((F.floor(idx / 3) * 2 + F.when(idx % 3 == 0, 1).otherwise(2)))).cast("int")


def persistence_streak(panel: DataFrame) -> DataFrame:
    """Semesters of unbroken stay at the first college, and the semester of the first bachelor's.

    The streak runs from the first check while the top college stays the
    first check's college (August checks included); it ends at the first
    bachelor's degree, counting that check when the degree is from the same
    college.
    """
    per = (panel.groupBy("contact_id")
           .agg(F.max(F.when(F.col("check_idx") == 0, F.col("college"))).alias("first_college"),
                F.min(F.when(F.col("grad_four_year").isNotNull(), F.col("check_idx"))).alias("first_ba"),
                F.max("check_idx").alias("last_idx")))
    j = panel.select("contact_id", "check_idx", "college", "grad_four_year").join(per, "contact_id")
    before_ba = F.col("first_ba").isNull() | (F.col("check_idx") < F.col("first_ba"))
    mismatch = ~F.col("college").eqNullSafe(F.col("first_college"))
    breaks = (j.groupBy("contact_id", "first_college", "first_ba", "last_idx")
              .agg(F.min(F.when(before_ba & mismatch, F.col("check_idx"))).alias("first_break"),
                   F.max(F.when(F.col("check_idx") == F.col("first_ba"), F.col("grad_four_year")))
                   .alias("ba_college")))
    through = (F.when(F.col("first_college").isNull(), -1)
               .when(F.col("first_break").isNotNull(), F.col("first_break") - 1)
               .when(F.col("first_ba") == 0, 0)
               .when(F.col("first_ba").isNotNull(),
                     F.when(F.col("ba_college") == F.col("first_college"), F.col("first_ba"))
                     .otherwise(F.col("first_ba") - 1))
               .otherwise(F.col("last_idx")))
    return breaks.select("contact_id", "first_college",
                         _semester_through(through).alias("persist_semesters"),
                         _semester_through(F.coalesce(F.col("first_ba"), F.lit(-1))).alias("ba_semester"))


def projected_rates(panel: DataFrame, accounts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Projected graduation (PGR) and first-year retention (IRR) rates per check, with the panel columns ``keep``.

    A rate of 0 counts as unknown, as in the CRM. At a college that already
    granted the top degree both rates are 1. Subgroup students use the
    minority completion rate and a retention rate reduced by half the
    completion gap; at two-year colleges half the transfer rate is added.
    """
    acc = account_rates(accounts, keep=["name", "ncesid__c", "college_type__c"]).select(
        F.col("id").alias("college"), F.col("name").alias("college_name"),
        F.col("ncesid__c").alias("college_nces"),
        simple_college_type("college_type__c").alias("college_type"),
        "retention", "completion", "minority_completion", "transfer", "minority_transfer")
    j = panel.join(acc, "college", "left")
    known = lambda c: F.when(F.col(c) != 0, F.col(c))
    two_yr = F.col("college_type") == "2 yr"
    counted = F.col("college_type").isin("4 yr", "2 yr")
    plain_pgr = F.when(two_yr & known("transfer").isNotNull(),
                       F.coalesce(known("completion"), F.lit(0.0)) + F.col("transfer") / 2.0
                       ).otherwise(F.col("completion"))
    gap = F.col("completion") - F.col("minority_completion")
    sub_irr = F.when(known("completion").isNotNull() & known("minority_completion").isNotNull()
                     & known("retention").isNotNull() & (gap / 2 < F.col("retention")) & (gap > 0),
                     F.col("retention") - gap / 2).otherwise(F.col("retention"))
    sub_pgr = F.when(two_yr & known("minority_transfer").isNotNull(),
                     F.coalesce(F.col("minority_completion"), F.lit(0.0))
                     + F.col("minority_transfer") / 2.0).otherwise(F.col("minority_completion"))
    graduated_here = F.col("college").isNotNull() & (F.col("degree_college") == F.col("college"))
    pgr = (F.when(F.col("college").isNull(), F.lit(None).cast("double"))
           .when(graduated_here, F.lit(1.0))
           .when(~F.coalesce(counted, F.lit(False)), F.lit(0.0))
           .when(F.col("is_aah"), sub_pgr).otherwise(plain_pgr))
    irr = (F.when(F.col("college").isNull(), F.lit(None).cast("double"))
           .when(graduated_here, F.lit(1.0))
           .when(~F.coalesce(counted, F.lit(False)), F.lit(0.0))
           .when(F.col("is_aah"), sub_irr).otherwise(F.col("retention")))
    return j.select(
        "contact_id", "check_idx", "check_date", *(keep or []), "college",
        F.when(~graduated_here, F.col("college_name")).alias("college_name"),
        F.when(~graduated_here, F.col("college_nces")).alias("college_nces"),
        F.when(graduated_here, F.lit("Grad")).when(F.col("college").isNotNull(), F.col("college_type"))
        .alias("college_type"),
        pgr.alias("pgr"), irr.alias("irr"))
