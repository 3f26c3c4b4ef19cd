"""Application feed operators: collapsing redeliveries and request validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import full_match, parse_day_month_year, strip_outer_whitespace
from lendscope.schemas import REQUEST_FIELDS

KEY = "application_id"


def one_per_application(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep one row per application id.

    Redelivered copies carry the same id and identical values in every column, so
    distinct rows are one per application. ``distinct`` plans a hash aggregate
    keyed on the columns (partial on the map side, no sort), where dropping
    duplicates by key alone would need ``first()`` buffers that force a sort-based
    aggregate for text columns. Apply it to the narrowest frame possible, ideally
    the computed results, so the shuffle carries few columns. ``key`` must be
    among the columns.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column")
    return df.distinct()


# Accepted choices of the enumerated request fields; matched exactly (case and spaces count).
CHOICES: dict[str, list[str]] = {
    "gender": ["MALE", "FEMALE"],
    "marital_status": ["MARRIED", "UNMARRIED"],
    "education_type": ["GRADUATE", "NONGRADUATE"],
    "employment_type": [
        "GOVERNMMENT",
        "HOUSEWIFE",
        "MILITARY",
        "PRIVATE SECTOR",
        "PUBLIC SECTOR",
        "OTHERS",
        "NO RESPONSE",
    ],
    "residential_area_type": ["RURAL", "URBAN", "SEMIURBAN"],
    "grade": ["A", "B", "C", "D", "E", "F"],
    "home_ownership": ["OWN", "MORTGAGE", "RENT", "OTHER"],
    "loan_purpose": ["CREDIT CARD", "DEBT", "PURCHASE", "OTHER"],
}

# The three choices that a corrected employment list also accepts.
CORRECTED_EMPLOYMENT_EXTRA = ["SELF EMPLOYED", "STUDENT", "UNEMPLOYED"]

# Maximum length of the free-text fields, after outer white space is removed.
TEXT_LIMITS: dict[str, int] = {
    "pan": 10,
    "date_of_birth": 20,
    "address": 255,
    "city": 100,
    "state": 100,
    "pincode": 100,
    "mobile": 10,
}

# Fields whose value must be a whole number.
INTEGRAL_FIELDS = {
    "dependents",
    "annual_income",
    "loan_amount_required",
    "loan_tenure",
    "existing_loans_count",
    "employment_length",
    "months_since_last_delinquency",
}

# Inclusive ranges.
RANGES: dict[str, tuple[float, float]] = {
    "interest_rate": (6.0, 21.5),
    "months_since_last_delinquency": (0.0, 60.0),
}

PAN_PATTERN = "[A-Za-z]{5}[0-9]{4}[A-Za-z]"


def _trimmed(name: str) -> str:
    return f"_trimmed_{name}"


def field_error(name: str, semantics: str = "served", trimmed: bool = False) -> Column:
    """The reason code of one request field, or null when it passes.

    Codes, the first that applies: null, blank, too_long, format, choice, integer, range.
    With ``trimmed``, text fields read their outer-white-space-free value from a
    precomputed column (see ``validate``).
    """
    c = F.col(name)
    checks: list[tuple[Column, str]] = [(c.isNull(), "null")]
    if name in TEXT_LIMITS:
        t = F.col(_trimmed(name)) if trimmed else strip_outer_whitespace(c)
        checks.append((t == F.lit(""), "blank"))
        checks.append((F.length(t) > F.lit(TEXT_LIMITS[name]), "too_long"))
        if name == "pan":
            checks.append((~full_match(t, PAN_PATTERN), "format"))
        if name == "date_of_birth":
            checks.append((parse_day_month_year(t).isNull(), "format"))
    if name in CHOICES:
        allowed = list(CHOICES[name])
        if name == "employment_type" and semantics == "corrected":
            allowed += CORRECTED_EMPLOYMENT_EXTRA
        checks.append((~c.isin(allowed), "choice"))
    if name in INTEGRAL_FIELDS:
        checks.append((c != F.floor(c), "integer"))
    if name in RANGES:
        lo, hi = RANGES[name]
        checks.append(((c < F.lit(lo)) | (c > F.lit(hi)), "range"))
    expr = None
    for cond, code in reversed(checks):
        expr = F.when(cond, F.lit(code)) if expr is None else F.when(cond, F.lit(code)).otherwise(expr)
    return expr


def validation_errors(semantics: str = "served", trimmed: bool = False) -> Column:
    """``array<string>`` of 'field:code' for every failing request field, in request order."""
    items = [F.concat(F.lit(n + ":"), field_error(n, semantics, trimmed)) for n, _ in REQUEST_FIELDS]
    return F.array_compact(F.array(*items))


def validate(df: DataFrame, semantics: str = "served") -> DataFrame:
    """Add ``errors`` (every failing field with its code) and ``valid`` (no errors).

    Outer white space is stripped once per text field in a projection of its own
    (Spark keeps a non-cheap expression used several times in its own projection),
    so each check reads the stripped value instead of recomputing the regex.
    """
    stripped = df.withColumns({_trimmed(n): strip_outer_whitespace(F.col(n)) for n in TEXT_LIMITS})
    checked = stripped.withColumn("errors", validation_errors(semantics, trimmed=True))
    return checked.drop(*[_trimmed(n) for n in TEXT_LIMITS]).withColumn("valid", F.size("errors") == F.lit(0))


def reject_reasons(validated: DataFrame) -> DataFrame:
    """Count applications per failing (field, code); valid applications add nothing.

    Input must hold one row per application. The group keys are a few dozen
    (field, code) pairs, so the partial aggregate collapses each partition to at
    most that many rows before the shuffle.
    """
    parts = F.split(F.col("reason"), ":", 2)
    return (
        validated.select(F.explode("errors").alias("reason"))
        .select(parts.getItem(0).alias("field"), parts.getItem(1).alias("code"))
        .groupBy("field", "code")
        .agg(F.count(F.lit(1)).alias("applications"))
    )
