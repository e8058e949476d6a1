"""Cohort reports over the persistence panel: overviews, status shares, milestones, detail.

Cohorts are (class, school) plus an all-schools row per class; the all row is
left out when a class has a single school. The long form is the result; wide
sheets can pivot it last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_SCHOOLS = "All"

# Status labels of the cohort shares, in report order.
STATUS_SHARES = [
    ("grad_4yr", ["4yr Degree"]),
    ("grad_2yr", ["2yr Degree"]),
    ("grad_2_or_4yr", ["2yr Degree", "4yr Degree", "Master's", "Grad Degree"]),
    ("enrolled_2_or_4yr", ["Associate's", "Bachelor's"]),
    ("enrolled_4yr", ["Bachelor's"]),
    ("enrolled_2yr", ["Associate's"]),
    ("enrolled_trade", ["Trade/Vocational"]),
    ("enrolled_masters", ["Master's"]),
    ("grad_degree", ["Grad Degree"]),
    ("grad_trade", ["Trade Degree"]),
    ("no_attainment", [None]),
]

# Years after high school and the August check index that closes each.
MILESTONES = [("3", 8), ("4", 11), ("5", 14), ("6", 17)]
MILESTONE_LAST = "6+"
MILESTONE_LAST_MIN_CHECKS = 19


def by_cohort(rows: DataFrame, keys: list[str], aggs: list[Column],
              school: str = "high_school__c", cls: str = "hs_class__c") -> DataFrame:
    """Aggregate per (class, school) and per (class, All) in one pass over ``rows``.

    Each row is counted under its school and under 'All'; afterwards the All
    rows of classes with a single school are dropped, using the small
    aggregated result rather than another pass over the rows.
    """
    doubled = rows.withColumn(school, F.explode(F.array(F.col(school), F.lit(ALL_SCHOOLS))))
    out = doubled.groupBy(cls, school, *keys).agg(*aggs)
    schools = (out.where(F.col(school).isNull() | (F.col(school) != ALL_SCHOOLS))
               .groupBy(cls).agg(F.countDistinct(F.coalesce(F.col(school), F.lit(""))).alias("_schools")))
    single = schools.where(F.col("_schools") == 1).select(cls, F.lit(ALL_SCHOOLS).alias(school))
    return out.join(single, [cls, school], "left_anti")


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def persistence_overview(panel: DataFrame) -> DataFrame:
    """Share of each cohort in college or graduated per non-August check, in two views."""
    rows = panel.where(F.month("check_date") != 8)
    return by_cohort(rows, ["check_idx", "check_date", "semester"],
                     [F.count(F.lit(1)).alias("students"),
                      _share(F.col("in_college")).alias("in_college_or_graduated"),
                      _share(F.col("in_college_4yr")).alias("in_4yr_or_graduated")])


def _status_shares(rows: DataFrame, status: str, keys: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("students")]
    for name, labels in STATUS_SHARES:
        if labels == [None]:
            cond = F.col(status).isNull()
        else:
            cond = F.col(status).isin(labels)
        aggs.append(_share(cond).alias(name))
    return by_cohort(rows, keys, aggs)


def cohort_status(panel: DataFrame, grad_only: bool = False) -> DataFrame:
    """Head count and eleven status shares per cohort and check date."""
    status = "degree_status" if grad_only else "status"
    return _status_shares(panel, status, ["check_idx", "check_date"])


def graduation_milestones(panel: DataFrame) -> DataFrame:
    """Degree-status shares per cohort three, four, five, six and more than six years out.

    Every contact of a class has the same check dates, so the class's last
    check is the contact's last; a window per contact finds it without
    another pass. Each row then carries the milestone labels it stands for.
    """
    last = F.max("check_idx").over(Window.partitionBy("contact_id"))
    labels = [F.when(F.col("check_idx") == idx, F.lit(label)) for label, idx in MILESTONES]
    labels.append(F.when((F.col("check_idx") == F.col("_last"))
                         & (F.col("_last") + 1 >= MILESTONE_LAST_MIN_CHECKS), F.lit(MILESTONE_LAST)))
    rows = (panel.withColumn("_last", last)
            .withColumn("years_out", F.explode(F.filter(F.array(*labels), lambda x: x.isNotNull())))
            .drop("_last"))
    return _status_shares(rows, "degree_status", ["years_out", "check_idx"])


def short_status(status: Column, degree_status: Column) -> Column:
    """Twelve short labels from the top status and the top degree status."""
    return (F.when(degree_status == "Grad Degree", "Has grad degree")
            .when(degree_status == "4yr Degree",
                  F.when(status == "Master's", "Has 4yr, persuing grad").otherwise("Has 4yr"))
            .when(degree_status == "2yr Degree",
                  F.when(status == "Bachelor's", "Has 2yr, pursuing 4yr").otherwise("Has 2yr"))
            .when(degree_status == "Trade Degree",
                  F.when(status == "Bachelor's", "Has trade, pursuing 4yr")
                  .when(status == "Associate's", "Has trade, pursuing 2yr").otherwise("Has trade"))
            .when(status == "Bachelor's", "Pursuing 4yr")
            .when(status == "Associate's", "Pursuing 2yr")
            .when(status == "Trade/Vocational", "Pursuing trade")
            .otherwise("No college"))


def short_statuses(panel: DataFrame) -> DataFrame:
    return panel.select("contact_id", "check_idx", "check_date", "status", "degree_status",
                        short_status(F.col("status"), F.col("degree_status")).alias("short_status"))


# Panel columns that the student detail and the report need beside the rates.
RATED_COLUMNS = ["hs_class__c", "high_school__c", "semester", "status", "degree_status"]


def cohort_detail(rated: DataFrame, streaks: DataFrame) -> DataFrame:
    """One row per student: status at the last check of all, first college and its rates, semesters of unbroken
    stay there and until the first bachelor's degree, then per semester (non-August checks) the college, its
    type, the projected rate and its change since the previous one.

    ``rated`` holds the projected rates per check with ``RATED_COLUMNS``, ``streaks`` the persistence streaks.
    """
    semester = F.month("check_date") != 8
    w = Window.partitionBy("contact_id", semester).orderBy("check_idx")
    change = F.coalesce(F.col("pgr"), F.lit(0.0)) - F.coalesce(F.lag("pgr").over(w), F.lit(0.0))
    per_term = F.struct("check_idx", "check_date", "semester", "college_name", "college_type", "pgr", "pgr_change")
    first = F.struct(F.col("check_idx").alias("k"), "college_name", "college_nces", "college_type", "pgr", "irr")
    latest = F.struct(F.col("check_idx").alias("k"), "status", "degree_status")
    return (rated.withColumn("pgr_change", change).groupBy("contact_id", "hs_class__c", "high_school__c")
            .agg(F.max(latest).alias("now"), F.min(F.when(semester, first)).alias("first"),
                 F.array_sort(F.collect_list(F.when(semester, per_term))).alias("terms"))
            .join(streaks.select("contact_id", "persist_semesters", "ba_semester"), "contact_id", "left")
            .select("contact_id", "hs_class__c", "high_school__c",
                    F.col("now.status").alias("current_status"),
                    short_status(F.col("now.status"), F.col("now.degree_status")).alias("current_short_status"),
                    F.col("first.college_name").alias("first_college"),
                    F.col("first.college_nces").alias("first_college_nces"),
                    F.col("first.college_type").alias("first_college_type"),
                    F.col("first.pgr").alias("first_pgr"), F.col("first.irr").alias("first_irr"),
                    "persist_semesters", "ba_semester", "terms"))


def cohort_rates(rated: DataFrame) -> DataFrame:
    """Mean projected rates per cohort and non-August check; a student without a rate counts as 0."""
    mean = lambda c: F.avg(F.coalesce(F.col(c), F.lit(0.0)))
    return by_cohort(rated.where(F.month("check_date") != 8), ["check_idx", "check_date"],
                     [F.count(F.lit(1)).alias("students"), mean("pgr").alias("mean_pgr"), mean("irr").alias("mean_irr")])


REPORT_KEYS = ["section", "hs_class__c", "high_school__c", "point", "students"]


def _long(df: DataFrame, section: str, point: Column, measures: list[str]) -> DataFrame:
    wide = df.select(F.lit(section).alias("section"), "hs_class__c", "high_school__c",
                     point.alias("point"), "students", *measures)
    return wide.unpivot(REPORT_KEYS, measures, "measure", "share")


def persistence_report(panel: DataFrame, rated: DataFrame) -> DataFrame:
    """The cohort report as one long table: section, cohort, point, head count, measure, share.

    Sections: ``student`` (one row per student and check date, with contact_id, status and
    degree_status, which other sections leave null, and the projected graduation rate),
    ``projected`` (mean projected rates by non-August check), ``overview`` (in college or graduated, any and four-year view, by
    non-August check), ``status`` (eleven status shares by check date) and
    ``milestone`` (eleven degree shares three to six-plus years out).
    """
    share_names = [name for name, _ in STATUS_SHARES]
    over = _long(persistence_overview(panel), "overview", F.col("check_date").cast("string"),
                 ["in_college_or_graduated", "in_4yr_or_graduated"])
    status = _long(cohort_status(panel), "status", F.col("check_date").cast("string"), share_names)
    miles = _long(graduation_milestones(panel), "milestone", F.col("years_out"), share_names)
    rates = _long(cohort_rates(rated), "projected", F.col("check_date").cast("string"), ["mean_pgr", "mean_irr"])
    students = rated.select(
        F.lit("student").alias("section"), "hs_class__c", "high_school__c", F.col("check_date").cast("string").alias("point"),
        F.lit(1).cast("long").alias("students"), F.lit("pgr").alias("measure"), F.col("pgr").alias("share"),
        "contact_id", "status", "degree_status")
    cohorts = over.unionByName(status).unionByName(miles).unionByName(rates)
    return students.unionByName(cohorts, allowMissingColumns=True)


def write_persistence_report(panel: DataFrame, rated: DataFrame, path: str) -> None:
    """Write the report with one folder per class year, rows sorted inside each."""
    from ..sources.sinks import write_split
    write_split(persistence_report(panel, rated), path, "hs_class__c",
                ["section", "high_school__c", "point", "measure", "contact_id"])
