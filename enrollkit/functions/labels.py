"""Label rules shared by the jobs, each a ``when`` chain (first match wins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- terms

def term_of_month(month: Column) -> Column:
    """Semester of a piece by its start month: Aug–Dec Semester 1, Jan–Jun Semester 2, July Summer."""
    return (F.when(month >= 8, F.lit("Semester 1"))
            .when(month <= 6, F.lit("Semester 2"))
            .otherwise(F.lit("Summer")))


def term_of_span(begin: Column, end: Column) -> Column:
    """Semester of a short record: both ends Aug–Dec, both Jan–Jun, else Summer."""
    mb, me = F.month(begin), F.month(end)
    return (F.when((mb >= 8) & (me >= 8), F.lit("Semester 1"))
            .when((mb <= 6) & (me <= 6), F.lit("Semester 2"))
            .otherwise(F.lit("Summer")))


def academic_year(term: Column, start: Column) -> Column:
    """Start year, plus one for Semester 1."""
    return F.year(start) + F.when(term == "Semester 1", 1).otherwise(0)


def term_label(term: Column, year: Column) -> Column:
    return F.concat(term, F.lit(" "), year.cast("string"))


# ---------------------------------------------------------------- degrees

def warehouse_degree_type(title: Column | str, level: Column | str) -> Column:
    """Degree class of the warehouse's degree table (case-sensitive, no trimming)."""
    t, lv = _c(title), _c(level)
    return (F.when(t.contains("CERT"), F.lit("Certificate"))
            .when(t.startswith("B") | (t == "ACHELOR OF ARTS"), F.lit("Bachelors"))
            .when(t.startswith("ASSO") | t.startswith("AA"), F.lit("Associates"))
            .when(t.startswith("MAST") | t.startswith("MB") | t.startswith("MS"), F.lit("Masters"))
            .when(t.startswith("JD"), F.lit("Juris Doctor (Law)"))
            .when(t.isNull() & (lv == "4-year"), F.lit("Bachelors"))
            .when(t.isNull() & (lv == "2-year"), F.lit("Associates"))
            .otherwise(F.lit("Some Other Post-Secondary Education")))


def crm_degree_type(title: Column | str, level: Column | str, graduated: Column | str) -> Column:
    """Degree type of the CRM-shaped spell table: college level first, then title prefixes."""
    t, lv, g = _c(title), _c(level), _c(graduated)

    def starts(*prefixes: str) -> Column:
        return _any([t.startswith(p) for p in prefixes])

    four_year_excluded = _any([t.startswith(p) for p in ("JD", "MB", "MS", "MAST", "CERT", "ASSO")])
    return (F.when((g == "Y") & (lv == "4-year") & ~F.coalesce(four_year_excluded, F.lit(False)),
                   F.lit("Bachelors"))
            .when((g == "Y") & (lv == "2-year") & ~F.coalesce(t.startswith("CERT"), F.lit(False)),
                  F.lit("Associates"))
            .when(starts("B"), F.lit("Bachelors"))
            .when(starts("CERT"), F.lit("Certificate"))
            .when(starts("ASSO"), F.lit("Associates"))
            .when(starts("MAST", "MB", "MS"), F.lit("Masters"))
            .when(starts("JD"), F.lit("Juris Doctor (Law)"))
            .otherwise(F.lit("")))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def guess_degree_type(title: Column | str) -> Column:
    """Guess for an unlisted title by its first character."""
    first = _c(title).substr(1, 1)
    return (F.when(first == "A", F.lit("Associate's"))
            .when(first == "B", F.lit("Bachelor's"))
            .when(first == "C", F.lit("Certificate"))
            .when(first == "M", F.lit("Master's"))
            .otherwise(F.lit("?")))


TBD_DEGREE = "Associate's or Certificate (TBD)"


def check_degree_crm_only(degree: Column | str, college_type: Column | str) -> Column:
    """Correct an implausible CRM degree type from the college sector (CRM-only form)."""
    d, ct = _c(degree), _c(college_type)
    expected = F.when(ct.contains("4"), F.lit("Bachelor's")).otherwise(F.lit(TBD_DEGREE))
    spared = _any([d.startswith(p) for p in ("A", "C", "T", "E")])
    return (F.when(ct == "Military Enlistment", F.lit("Employment"))
            .when(ct.isNull() | (ct == ""), d)
            .when(d == expected, d)
            .when(d.isNull() | (d == ""), expected)
            .when(expected.startswith("A") & ~spared, expected)
            .otherwise(d))


def check_degree_matched(existing: Column | str, incoming: Column | str,
                         college_type: Column | str) -> Column:
    """Keep the CRM degree type of a matched pair unless it is implausible."""
    d, inc, ct = _c(existing), _c(incoming), _c(college_type)
    expected = (F.when(ct.isNull() | (ct == ""), inc)
                .when(ct.contains("4"), F.lit("Bachelor's"))
                .otherwise(F.lit(TBD_DEGREE)))
    return (F.when(ct == "Military Enlistment", F.lit("Employment"))
            .when(d.isNull() | (d == ""), inc)
            .when(expected.startswith("A") & ~(d.startswith("A") | d.startswith("C")), inc)
            .otherwise(d))


# ---------------------------------------------------------------- statuses

ENROLLMENT_CODE_LABELS = {
    # clearinghouse enrollment status codes and their warehouse labels
    "F": "Enrolled Full-time",
    "H": "Enrolled Half-time",
    "Q": "Enrolled Three Quarter-time",
    "L": "Enrolled Less Than Half-time",
    "A": "On Leave",
}


def warehouse_spell_status(graduated: Column, code: Column, college: Column,
                           next_college: Column, days_to_next: Column, gap: int = 131) -> Column:
    """Ten-way status of a warehouse spell."""
    moved = next_college.isNotNull() & (next_college != college)
    chain = (F.when(graduated, F.lit("Graduated"))
             .when(code == "W", F.lit("Withdrew"))
             .when(moved & (days_to_next < gap), F.lit(f"Transferred Within {gap} days"))
             .when(moved & (days_to_next > gap), F.lit(f"Transferred After {gap} days")))
    for k, label in ENROLLMENT_CODE_LABELS.items():
        chain = chain.when(code == k, F.lit(label))
    return chain.otherwise(F.lit("Enrolled (No Detail)"))


def crm_spell_status(graduated: Column, code: Column, college: Column, next_start: Column,
                     next_college: Column, days_to_next: Column, gap: int = 131) -> Column:
    """Status of the CRM-shaped spell table.

    Differs from the warehouse status in two branches: "Transferred After" needs
    no other-college test, and a spell without a next spell is "Withdrew".
    """
    moved = next_college.isNotNull() & (next_college != college)
    chain = (F.when(graduated, F.lit("Graduated"))
             .when(code == "W", F.lit("Withdrew"))
             .when(moved & (days_to_next < gap), F.lit(f"Transferred Within {gap} days"))
             .when(days_to_next > gap, F.lit(f"Transferred After {gap} days"))
             .when(next_start.isNull(), F.lit("Withdrew")))
    for k, label in ENROLLMENT_CODE_LABELS.items():
        chain = chain.when(code == k, F.lit(label))
    return chain.otherwise(F.lit("Enrolled (No Detail)"))


# ---------------------------------------------------------------- colleges and people

# CRM college sector labels and their simple type.
SIMPLE_COLLEGE_TYPES = {
    "Public, 4-year or above": "4 yr",
    "Private not-for-profit, 4-year or above": "4 yr",
    "Private for-profit, 4-year or above": "4 yr",
    "Public, 2-year": "2 yr",
    "Private not-for-profit, 2-year": "2 yr",
    "Private for-profit, 2-year": "2 yr",
    "Private for-profit, less than 2-year": "Trade",
    "< 2-year, Private for-profit": "Trade",
    "Non-accredited": "Trade",
    "Employment": "Employment",
    "Military Enlistment": "Employment",
}


def simple_college_type(c: Column | str) -> Column:
    m = F.create_map(*[F.lit(x) for kv in SIMPLE_COLLEGE_TYPES.items() for x in kv])
    return F.coalesce(F.try_element_at(m, _c(c)), F.lit("Unknown"))


# Ethnicities counted in the report's subgroup (African American, Hispanic and others).
SUBGROUP_ETHNICITIES = ["African American", "Hispanic", "Multicultural", "Multi-Cultural",
                        "Native American", "Pacific Islander"]


def is_aah(c: Column | str) -> Column:
    return F.coalesce(_c(c).isin(SUBGROUP_ETHNICITIES), F.lit(False))


# Federal race labels and their two-letter codes in the request file.
RACE_CODES = {
    "American Indian or Alaska Native": "AM",
    "Asian": "AS",
    "Black or African American": "BL",
    "Hispanic": "HI",
    "Native Hawaiian or Other Pacific Islander": "PI",
    "Two or More Races": "MU",
    "White": "WH",
}


def race_code(c: Column | str) -> Column:
    m = F.create_map(*[F.lit(x) for kv in RACE_CODES.items() for x in kv])
    return F.try_element_at(m, _c(c))


def yes_no(c: Column | str) -> Column:
    """Boolean to ``Y``/``N``; NULL counts as ``N``."""
    return F.when(_c(c), F.lit("Y")).otherwise(F.lit("N"))
