"""Keeping one CRM contact per student: merging duplicates and linking students the import can't find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import not_blank

PERSON = "network_student_id__c"


def merge_duplicates(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged contacts, merges) of contacts that share a student id; a blank id matches nobody.

    The contact with the greatest id survives, as the import links to that one. Its
    blank fields take the value of the person's contact with the greatest id that has
    one. ``merged_contacts`` counts the person's contacts. merges: which contact
    (merged_id) went into which (survivor_id). Both come from partial aggregates, so a
    much-repeated student id is not gathered anywhere.
    """
    shared = not_blank(PERSON)
    person = [F.when(shared, F.col(PERSON)).alias("_person"), F.when(~shared, F.col("id")).alias("_alone")]

    def filled(name: str) -> Column:
        has = F.col(name).isNotNull()
        if contacts.schema[name].dataType == StringType():
            has = has & (F.col(name) != "")
        return F.coalesce(F.max_by(F.when(has, F.col(name)), F.when(has, F.col("id"))), F.max_by(name, "id")).alias(name)

    fields = [filled(c) for c in contacts.columns if c != "id"]
    merged = (contacts.groupBy(*person).agg(F.max("id").alias("id"), *fields, F.count(F.lit(1)).alias("merged_contacts"))
              .select(*contacts.columns, "merged_contacts"))
    survivors = merged.where("merged_contacts > 1").select(F.col(PERSON).alias("_person"), F.col("id").alias("survivor_id"))
    merges = (contacts.select(F.col("id").alias("merged_id"), F.col(PERSON).alias("_person")).join(survivors, "_person")
              .where("merged_id != survivor_id").select("merged_id", "survivor_id"))
    return merged, merges


def move_enrollments(enrollments: DataFrame, merges: DataFrame) -> DataFrame:
    """``enrollments`` with those of merged contacts under the surviving one; none is dropped."""
    moved = enrollments.join(merges, F.col("student__c") == F.col("merged_id"), "left")
    return moved.withColumn("student__c", F.coalesce("survivor_id", "student__c")).select(*enrollments.columns)


def with_enrollment_counts(merged: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Merged contacts with the number of CRM enrollments they have."""
    counts = enrollments.groupBy(F.col("student__c").alias("_contact")).agg(F.count(F.lit(1)).alias("enrollments"))
    return (merged.join(counts, F.col("id") == F.col("_contact"), "left").drop("_contact")
            .withColumn("enrollments", F.coalesce("enrollments", F.lit(0)).cast("bigint")))


def name_key(first: Column, last: Column) -> Column:
    """First and last name as upper-case letters without accents, hyphens and spaces; NULL parts are empty.

    Accented letters that decompose lose their mark; other letters stay as they are.
    """
    both = F.upper(F.concat(F.coalesce(first, F.lit("")), F.coalesce(last, F.lit(""))))
    return F.regexp_replace(F.translate(both, ACCENTED, PLAIN), r"\P{L}", "")


def _decomposed() -> tuple[str, str]:
    """Upper-case letters that Unicode decomposes into a letter and marks, and those letters."""
    import unicodedata
    pairs = {}
    for code in range(0xC0, 0x2000):
        letter = chr(code)
        parts = [c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c)]
        if len(parts) == 1 and parts[0] != letter and letter == letter.upper():
            pairs[letter] = parts[0]
    return "".join(pairs), "".join(pairs.values())


ACCENTED, PLAIN = _decomposed()


def _one_edit_keys(name: Column) -> Column:
    """The name and the name without each of its letters.

    Two names that differ by one inserted, deleted or replaced letter share one of these.
    """
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                          lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), without))


def link_students(students: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contacts without a student id that could be ``students`` (student_id, first_name, last_name, hs_class).

    A candidate has the same class year and a name that differs by at most one letter.
    contact_id is set where student and contact are each other's only candidate, so no
    contact goes to two students. Names meet on shared keys (see ``_one_edit_keys``)
    instead of being compared in pairs.
    """
    own = students.withColumn("_name", name_key(F.col("first_name"), F.col("last_name")))
    free = contacts.where(~not_blank(PERSON) & F.col("hs_class__c").isNotNull()).select(
        F.col("id").alias("_contact"), F.col("hs_class__c").alias("hs_class"), name_key(F.col("firstname"), F.col("lastname")).alias("_other"))
    pairs = (own.select("student_id", "hs_class", "_name", F.explode(_one_edit_keys(F.col("_name"))).alias("_key"))
             .join(free.withColumn("_key", F.explode(_one_edit_keys(F.col("_other")))), ["hs_class", "_key"])
             .where(F.levenshtein("_name", "_other") <= 1).select("student_id", "_contact").distinct())
    wanted = pairs.groupBy("_contact").agg(F.count(F.lit(1)).alias("_students"))
    found = (pairs.join(wanted, "_contact").groupBy("student_id")
             .agg(F.count(F.lit(1)).alias("candidates"), F.max("_contact").alias("_contact"), F.max("_students").alias("_students")))
    only = (F.col("candidates") == 1) & (F.col("_students") == 1)
    return own.join(found, "student_id", "left").select(
        "student_id", "first_name", "last_name", "hs_class", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(only, F.col("_contact")).alias("contact_id"))
