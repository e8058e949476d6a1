"""What became of the students who went to a college: return, graduation, transfer and stopping out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..functions.labels import academic_year, simple_college_type, term_label, term_of_month, warehouse_degree_type
from ..functions.text import drop_trailing_underscore
from ..operators.logistic import fit_logistic_by_group
from . import persistence
from .crm import account_rates
from .importer import account_ids, contact_ids, resolve_keys
from .lines import GAP_DAYS

GRADUATION_YEARS = 6


def _found(detail: DataFrame) -> DataFrame:
    return (detail.where(F.col("record_found_y_n") == "Y")
            .withColumn("student_id", drop_trailing_underscore("your_unique_identifier"))
            .withColumn("begin", F.when(F.col("graduated") == "N", parse_ymd("enrollment_begin")))
            .withColumn("award", F.when(F.col("graduated") == "Y", parse_ymd("graduation_date"))))


def college_years(detail: DataFrame, colleges: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per student and CRM account (NULL: not in the CRM), with what the extracts say of them.

    first: earliest term there; falls: years in which a term there began from August on;
    award: earliest degree there. entered: the student's earliest term anywhere, and
    last_seen: the newest extract that reports them. Repeated lines change nothing. The
    lines are reduced to one row per student and college code before anything else.
    """
    begin = F.col("begin")
    by_code = (_found(detail).groupBy("student_id", "college_code_branch")
               .agg(F.min("begin").alias("first"), F.min("award").alias("award"), F.max("as_of").alias("seen"),
                    F.collect_set(F.when(F.month(begin) >= 8, F.year(begin))).alias("falls")))
    known = resolve_keys(by_code, colleges).join(account_ids(accounts), "ncesid", "left")
    by_account = (known.groupBy("student_id", "account_id")
                  .agg(F.min("first").alias("first"), F.min("award").alias("award"), F.max("seen").alias("seen"),
                       F.array_distinct(F.flatten(F.collect_list("falls"))).alias("falls")))
    student = Window.partitionBy("student_id")
    return (by_account.withColumn("entered", F.min("first").over(student))
            .withColumn("last_seen", F.max("seen").over(student)).drop("seen"))


def entrants(years: DataFrame) -> DataFrame:
    """Rows of ``college_years`` where the student's college life began, in autumn of the year ``year``."""
    return (years.where(F.col("account_id").isNotNull() & (F.col("first") == F.col("entered")) & (F.month("entered") >= 8))
            .withColumn("year", F.year("entered")))


def _limit(year: Column) -> Column:
    """The last day of the time to graduate of those who entered in ``year``."""
    return F.make_date(year + GRADUATION_YEARS, F.lit(8), F.lit(31))


def _published(accounts: DataFrame, *rates: str) -> DataFrame:
    """Account names with published rates; 0 means unknown."""
    return account_rates(accounts, keep=["name"]).select(
        F.col("id").alias("account_id"), "name", *[F.when(F.col(r) != 0, F.col(r)).alias(f"published_{r}") for r in rates])


def college_outcomes(detail: DataFrame, colleges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per college, the share of entrants who returned after a year and who graduated within six, beside the published rates.

    Each share counts only entrants whom an extract still reports after the time is up:
    Dec 31 of the next year, and Aug 31 six years on. Without any, it is NULL.
    """
    year = F.col("year")
    returned = F.when(F.col("last_seen") >= F.make_date(year + 1, F.lit(12), F.lit(31)), F.array_contains("falls", year + 1))
    finished = F.when(F.col("last_seen") >= _limit(year), F.coalesce(F.col("award") <= _limit(year), F.lit(False)))
    shares = (entrants(college_years(detail, colleges, accounts))
              .select("account_id", returned.alias("returned"), finished.alias("finished")).groupBy("account_id")
              .agg(F.count(F.lit(1)).alias("entrants"),
                   F.count("returned").alias("retention_base"), F.avg(F.col("returned").cast("int")).alias("retention"),
                   F.count("finished").alias("graduation_base"), F.avg(F.col("finished").cast("int")).alias("graduation")))
    rates = _published(accounts, "retention", "completion").withColumnRenamed("published_completion", "published_graduation")
    return shares.join(rates, "account_id").select(
        "account_id", "name", "entrants", "retention_base", "retention", "published_retention",
        "graduation_base", "graduation", "published_graduation")


def transfer_success(detail: DataFrame, colleges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per two-year college, how many entrants went on to a four-year college and earned a bachelor's there within six years.

    Counts entrants whom an extract still reports after those six years.
    """
    two_year = accounts.where(simple_college_type("college_type__c") == "2 yr").select(F.col("id").alias("account_id"))
    began = (entrants(college_years(detail, colleges, accounts)).join(two_year, "account_id", "left_semi")
             .where(F.col("last_seen") >= _limit(F.col("year"))).select("account_id", "student_id", "entered", _limit(F.col("year")).alias("limit")))
    degree = warehouse_degree_type("degree_title", "_2_year_4_year")
    later = (_found(detail).where(F.col("_2_year_4_year") == "4-year")
             .select("student_id", "begin", F.when(degree == "Bachelors", F.col("award")).alias("award"))
             .where("begin IS NOT NULL OR award IS NOT NULL").distinct())
    moved = F.coalesce(F.max((F.col("begin") > F.col("entered")) & (F.col("begin") <= F.col("limit"))), F.lit(False))
    finished = F.coalesce(F.max(F.col("award") <= F.col("limit")), F.lit(False))
    students = began.join(later, "student_id", "left").groupBy("account_id", "student_id").agg(moved.alias("moved"), finished.alias("finished"))
    counts = students.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("entrants"), F.count_if("moved").alias("transferred"), F.count_if(F.col("moved") & F.col("finished")).alias("graduated"))
    return counts.join(_published(accounts, "transfer"), "account_id").select(
        "account_id", "name", "entrants", "transferred", "graduated", (F.col("transferred") / F.col("entrants")).alias("transfer_rate"),
        F.when(F.col("transferred") > 0, F.col("graduated") / F.col("transferred")).alias("success_rate"), "published_transfer")


def stopped_out_students(detail: DataFrame, contacts: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Students whose newest extract shows no award and no term within ``gap`` days before it, with where and when they stopped.

    One aggregate per student and extract replaces a join of the lines with the newest dates.
    """
    begin = F.col("begin")
    end = F.when(begin.isNotNull(), parse_ymd("enrollment_end"))
    term = term_of_month(F.month(begin))
    dated = end.isNotNull()
    reports = (_found(detail).groupBy("student_id", "as_of")
               .agg(F.min(F.when(dated, begin)).alias("first_begin"),
                    F.max(F.when(dated, F.struct(end.alias("end"), "begin", "college_code_branch"))).alias("last"),
                    F.count_if(F.col("graduated") == "Y").alias("awards"),
                    F.size(F.collect_set(F.when(dated, term_label(term, academic_year(term, begin))))).cast("bigint").alias("semesters")))
    newest = (reports.groupBy("student_id").agg(F.max(F.struct("as_of", "first_begin", "last", "awards", "semesters")).alias("r"))
              .select("student_id", "r.*").withColumn("days_out", F.datediff("as_of", "last.end")))
    people = contact_ids(contacts).join(contacts.select(F.col("id").alias("contact_id"), "high_school__c"), "contact_id")
    return (newest.where((F.col("awards") == 0) & (F.col("days_out") > gap)).join(people, "student_id", "left")
            .select("student_id", "as_of", "first_begin", F.col("last.end").alias("last_end"), "days_out",
                    F.col("last.college_code_branch").alias("last_college"), "semesters", "contact_id",
                    F.col("high_school__c").alias("high_school")))


def college_choice(results: DataFrame, accounts: DataFrame, contacts: DataFrame, enrollments: DataFrame, as_of: str) -> DataFrame:
    """Per admitted student, the college with the best graduation rate that admitted them and the one they attended in the first fall.

    Colleges with an unknown rate don't count as admissions. The college attended is a two- or
    four-year one whose CRM enrollment covers the first check date; of several, that with the best rate.
    """
    rate = F.when(F.col("x6_yr_completion_rate__c") != 0, F.col("x6_yr_completion_rate__c") / 100)
    rated = accounts.select(F.col("id").alias("account"), "name", rate.alias("rate"))
    named = rated.groupBy("name").agg(F.max(F.struct("account", "rate")).alias("a")).where("a.rate IS NOT NULL")
    best = F.max(F.struct("a.rate", "a.account"))
    admitted = (results.where(F.col("y") == 1).join(named, F.col("college") == F.col("name"))
                .groupBy("student_id").agg(F.count_distinct("a.account").alias("admitted"), best.alias("best")))
    first = persistence.check_dates(contacts, as_of).where("check_idx = 0")
    there = (persistence.covering(first, enrollments).where(F.col("tier").isin("two_year", "four_year") & F.col("college__c").isNotNull())
             .join(rated, F.col("college__c") == F.col("account"), "left"))
    people = contacts.select(F.col("id").alias("contact_id"), F.col("network_student_id__c").alias("person")).where("person IS NOT NULL")
    attended = (there.join(people.hint("merge"), "contact_id").groupBy("person")
                .agg(F.max(F.struct(F.col("rate"), F.col("college__c").alias("account"))).alias("attended")))
    return admitted.join(attended, F.col("student_id").cast("string") == F.col("person"), "left").select(
        "student_id", "admitted", F.col("best.account").alias("best_college"), F.col("best.rate").alias("best_rate"),
        F.col("attended.account").alias("attended_college"), F.col("attended.rate").alias("attended_rate"),
        (F.col("best.rate") - F.col("attended.rate")).alias("gap"))


#: The check date in October a year after the first one.
SECOND_YEAR = 3


def second_year_return(contacts: DataFrame, enrollments: DataFrame, as_of: str) -> DataFrame:
    """How likely each student in the first year of college returns for a second, learned from earlier classes.

    A logistic model of being in college at the October check a year later, on high-school
    GPA, ACT score and whether the college is a four-year one. Students without either score
    are left out; without a finite best fit nobody is returned.
    """
    tiers = ["two_year", "four_year", "masters"]
    present = F.coalesce(*tiers, *[f"grad_{t}" for t in tiers]).isNotNull()
    checks = persistence.check_dates(contacts, as_of).where(F.col("check_idx").isin(0, SECOND_YEAR))
    at = lambda idx, value: F.max(F.when(F.col("check_idx") == idx, value))
    seen = (persistence.tier_sums(checks, enrollments).withColumn("present", present).groupBy("contact_id")
            .agg(at(0, F.col("present")).alias("entered"), at(0, F.col("four_year").isNotNull().cast("double")).alias("four"),
                 at(SECOND_YEAR, F.col("present").cast("double")).alias("y")))
    students = (seen.where("entered").join(contacts, F.col("contact_id") == F.col("id"))
                .select("contact_id", F.col("high_school__c").alias("high_school"), F.col("hs_final_gpa__c").alias("gpa"),
                        F.col("highest_act_score__c").alias("act"), "four", "y").dropna(subset=["gpa", "act"])
                .withColumn("model", F.lit("all")).checkpoint())
    fitted = fit_logistic_by_group(students.where("y IS NOT NULL"), "model", ["gpa", "act", "four"]).where("finite")
    score = F.col("intercept") + F.col("coef1") * F.col("gpa") + F.col("coef2") * F.col("act") + F.col("coef3") * F.col("four")
    return students.where("y IS NULL").join(fitted, "model").select("contact_id", "high_school", (1 / (1 + F.exp(-score))).alias("p_return"))
