"""Admission odds: named case slices, feature variants and one logistic model per case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.logistic import fit_logistic_by_group

BASELINES = {"none": None, "act25": "act25", "act50": "act50"}

# Commas outside double quotes separate the fields of a case line.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(f):
    inner = f.substr(F.lit(2), F.length(f) - 2)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def read_cases(lines: DataFrame) -> DataFrame:
    """Case file lines → (case_name, line_no, conditions); the last line of a name wins."""
    kept = lines.where(F.col("line").isNotNull() & (F.trim("line") != "")
                       & ~F.col("line").startswith("#"))
    fields = F.transform(F.split("line", _FIELD_SPLIT), _unquote)
    parsed = kept.select("line_no", fields.alias("f"))
    n_pairs = F.floor((F.size("f") - 1) / 2).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), n_pairs - 1),
        lambda i: F.struct(F.element_at("f", i * 2 + 2).alias("column"),
                           F.element_at("f", i * 2 + 3).alias("value")))
    conditions = F.when(n_pairs > 0, pairs).otherwise(
        F.array().cast("array<struct<column:string,value:string>>"))
    cases = parsed.select(F.element_at("f", 1).alias("case_name"), "line_no",
                          conditions.alias("conditions"))
    return (cases.groupBy("case_name")
            .agg(F.max_by(F.struct("line_no", "conditions"), "line_no").alias("c"))
            .select("case_name", F.col("c.line_no").alias("line_no"),
                    F.col("c.conditions").alias("conditions")))


def cases_met(results: DataFrame, cases: DataFrame) -> Column:
    """The names of all cases whose conditions a row of ``results`` meets, as an array.

    The cases come from a hand-written file, so each becomes one predicate and
    a single scan decides all of them, without a join or shuffle.
    """
    named = []
    for case in cases.select("case_name", "conditions").collect():
        met = F.lit(True)
        for column, value in case["conditions"]:
            known = column in results.columns
            met &= F.col(f"`{column}`").cast("string") == F.lit(value) if known else F.lit(False)
        named.append(F.when(met, F.lit(case["case_name"])))
    return F.array_compact(F.array(*named).cast("array<string>"))


def case_slices(results: DataFrame, cases: DataFrame, key: str = "application_id") -> DataFrame:
    """(case_name, key) for every row that meets all conditions of a case."""
    return results.select(F.explode(cases_met(results, cases)).alias("case_name"), key)


def odds_features(results: DataFrame) -> DataFrame:
    """Three feature variants per application: ACT, ACT − ACT25, ACT − ACT50."""
    out = None
    for name, base in BASELINES.items():
        x2 = F.col("act") if base is None else F.col("act") - F.col(base)
        part = results.select("application_id", F.lit(name).alias("baseline"),
                              F.col("gpa").alias("x1"), x2.alias("x2"), "y")
        if base is not None:
            part = part.where(F.col(base).isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def case_models(results: DataFrame, cases: DataFrame, baseline: str = "none") -> DataFrame:
    """One logistic model per case: P(admit) from GPA and (relative) ACT."""
    base = BASELINES[baseline]
    x2 = F.col("act") if base is None else F.col("act") - F.col(base)
    members = results.select(F.explode(cases_met(results, cases)).alias("case_name"),
                             F.col("gpa").alias("x1"), x2.alias("x2"), "y")
    counts = members.groupBy("case_name").agg(F.count(F.lit(1)).alias("n"))
    fits = fit_logistic_by_group(members.dropna(), "case_name")
    fitted = fits.where(F.col("finite") & (F.col("rows") >= 2))
    return counts.join(fitted, "case_name").select(
        "case_name", "n", F.col("coef1").alias("gpa_coef"), F.col("coef2").alias("act_coef"),
        "intercept", "score", "loss")


def admission_odds(results: DataFrame, case_lines: DataFrame, baseline: str = "none") -> DataFrame:
    """The models of all cases in a case file."""
    return case_models(results, read_cases(case_lines), baseline)


def predict_admission(results: DataFrame, case_lines: DataFrame,
                      case_name: str = "All Students") -> DataFrame:
    """Score every application with non-NULL GPA and ACT using the all-rows case's model.

    The case without conditions is fitted; with several, ``case_name`` is
    preferred. The fitted model is three numbers, applied as literals.
    """
    cases = read_cases(case_lines).where(F.size("conditions") == 0)
    unconditioned = [r["case_name"] for r in cases.select("case_name").collect()]
    if not unconditioned:
        raise ValueError("the case file has no case without conditions")
    chosen = case_name if case_name in unconditioned else sorted(unconditioned)[0]
    model = case_models(results, cases.where(F.col("case_name") == chosen)).first()
    if model is None:
        raise ValueError(f"case {chosen!r} has no finite model")
    eta = (F.lit(model["intercept"]) + F.lit(model["gpa_coef"]) * F.col("gpa")
           + F.lit(model["act_coef"]) * F.col("act"))
    p = 1.0 / (1.0 + F.exp(-eta))
    return (results.where(F.col("gpa").isNotNull() & F.col("act").isNotNull())
            .select("application_id", p.alias("p"), (p >= 0.5).alias("predicted")))


def approx_gpa_quantiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate GPA quartiles per high school (rank error at most 1/accuracy of the group)."""
    q = F.percentile_approx("gpa", [0.25, 0.5, 0.75], accuracy)
    return (results.where(F.col("gpa").isNotNull()).groupBy("high_school")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("high_school", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))
