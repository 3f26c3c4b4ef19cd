"""Risk measures of loan applications, over every row of a table or stream.

Each measure is a column expression over the request fields, so a whole
assessment is one narrow projection: no shuffle, no Python UDF. Fixed models
arrive as coefficient dictionaries (see ``coefficients``); each measure falls
back on its own, as the served application did.

``semantics='served'`` reproduces the formulas as the application serves them;
``'corrected'`` follows their documented intent (class-1 probabilities, LGD as a
share, expected loss as PD x LGD x EAD, nulls instead of silent zeros).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import age_in_years, r2, sigmoid
from lendscope.operators.coefficients import INTERCEPT, linear_predictor, sum_over_names

PD_FLAG_THRESHOLD = 0.65


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _indicator(cond: Column) -> Column:
    return F.when(_is_true(cond), F.lit(1.0)).otherwise(F.lit(0.0))


# ---------------------------------------------------------------- segment model


def segment_features(semantics: str = "served") -> dict[str, Column]:
    """The twelve segment-model features, in model order."""
    graduate_text = "NONGRADUATE" if semantics == "corrected" else "GRADUATE"
    return {
        "Dependents": F.col("dependents"),
        "ApplicantIncome": r2(F.col("annual_income") / F.lit(12.0)),
        "CoapplicantIncome": F.lit(0.0),
        "LoanAmount": r2(F.col("loan_amount_required") / F.lit(1000.0)),
        "Loan_Amount_Term": F.col("loan_tenure"),
        "Credit_History": _indicator(F.col("existing_loan_flag")),
        "Gender_Male": _indicator(F.col("gender") == F.lit("MALE")),
        "Married_Yes": _indicator(F.col("marital_status") == F.lit("MARRIED")),
        # As served, the flag is set for graduates; corrected mode inverts it.
        "Education_Not Graduate": _indicator(F.col("education_type") == F.lit(graduate_text)),
        "Self_Employed_Yes": _indicator(F.col("self_employed_flag")),
        "Property_Area_Semiurban": _indicator(F.col("residential_area_type") == F.lit("SEMIURBAN")),
        "Property_Area_Urban": _indicator(F.col("residential_area_type") == F.lit("URBAN")),
    }


SEGMENT_REQUIRED = ["dependents", "annual_income", "loan_amount_required", "loan_tenure"]


def with_segment_eligibility(df: DataFrame, weights: dict[str, float], semantics: str = "served") -> DataFrame:
    """Add ``segment_score`` (linear predictor), ``customer_eligibility_flag``, ``segment_fell_back``."""
    fell_back = F.lit(False)
    for name in SEGMENT_REQUIRED:
        fell_back = fell_back | F.col(name).isNull()
    z = linear_predictor(weights, segment_features(semantics))
    # The model predicting 1 means eligible as served; corrected mode reads 0 as eligible.
    eligible = (z <= F.lit(0.0)) if semantics == "corrected" else (z > F.lit(0.0))
    fallback_flag = F.lit(None).cast("boolean") if semantics == "corrected" else F.lit(False)
    return df.withColumns(
        {
            "segment_score": F.when(~fell_back, z),
            "customer_eligibility_flag": F.when(fell_back, fallback_flag).otherwise(_is_true(eligible)),
            "segment_fell_back": fell_back,
        }
    )


# ---------------------------------------------------------------- default probability v1


def delinquency_features(as_of: Column) -> dict[str, Column]:
    """The ten delinquency-model features of an application, in model order.

    The application does not carry utilisation, debt ratio or past-due counts, so
    those are 0.
    """
    zero = F.lit(0.0)
    return {
        "RevolvingUtilizationOfUnsecuredLines": zero,
        "age": age_in_years(F.col("date_of_birth"), as_of).cast("double"),
        "NumberOfTime30_59DaysPastDueNotWorse": zero,
        "DebtRatio": zero,
        "MonthlyIncome": F.col("annual_income") / F.lit(12.0),
        "NumberOfOpenCreditLinesAndLoans": F.col("existing_loans_count"),
        "NumberOfTimes90DaysLate": zero,
        "NumberRealEstateLoansOrLines": _indicator(F.col("existing_home_loan_flag")),
        "NumberOfTime60_89DaysPastDueNotWorse": zero,
        "NumberOfDependents": F.col("dependents"),
    }


def with_pd_v1(df: DataFrame, weights: dict[str, float], as_of: Column, semantics: str = "served") -> DataFrame:
    """Add ``probability_of_default_score_v1``, ``_flag_v1`` and ``pd_v1_fell_back``.

    As served, the score is the class-0 probability 1 / (1 + exp(z)); corrected
    mode serves class 1.
    """
    feats = delinquency_features(as_of)
    fell_back = (
        feats["age"].isNull()
        | F.col("annual_income").isNull()
        | F.col("existing_loans_count").isNull()
        | F.col("dependents").isNull()
    )
    z = linear_predictor(weights, feats)
    p = sigmoid(z) if semantics == "corrected" else F.lit(1.0) / (F.lit(1.0) + F.exp(z))
    score = r2(p)
    null_d = F.lit(None).cast("double")
    null_b = F.lit(None).cast("boolean")
    corrected = semantics == "corrected"
    return df.withColumns(
        {
            "probability_of_default_score_v1": F.when(fell_back, null_d if corrected else F.lit(0.0)).otherwise(score),
            "probability_of_default_flag_v1": F.when(fell_back, null_b if corrected else F.lit(False)).otherwise(
                score > F.lit(PD_FLAG_THRESHOLD)
            ),
            "pd_v1_fell_back": fell_back,
        }
    )


# ---------------------------------------------------------------- bin-based models


def bin_model_probability(weights: dict[str, float]) -> Column:
    """The class-1 probability of a fixed model over the active ``bins``, unrounded."""
    z = F.lit(float(weights.get(INTERCEPT, 0.0))) + sum_over_names(
        F.col("bins"), {k: v for k, v in weights.items() if k != INTERCEPT}
    )
    return sigmoid(z)


def with_pd_v2(df: DataFrame, weights: dict[str, float], semantics: str = "served") -> DataFrame:
    """Add ``probability_of_default_score_v2``, ``_flag_v2`` and ``pd_v2_fell_back`` (needs ``bins``)."""
    fb = F.col("bins_fell_back")
    score = r2(bin_model_probability(weights))
    corrected = semantics == "corrected"
    return df.withColumns(
        {
            "probability_of_default_score_v2": F.when(fb, F.lit(None).cast("double") if corrected else F.lit(0.0))
            .otherwise(score),
            "probability_of_default_flag_v2": F.when(fb, F.lit(None).cast("boolean") if corrected else F.lit(False))
            .otherwise(score > F.lit(PD_FLAG_THRESHOLD)),
            "pd_v2_fell_back": fb,
        }
    )


def with_exposure_at_default(df: DataFrame, weights: dict[str, float], semantics: str = "served") -> DataFrame:
    """Add ``exposure_at_default`` (a factor in [0, 1]) and ``ead_fell_back`` (needs ``bins``).

    Corrected mode also adds ``ead_amount`` = factor x requested amount.
    """
    fb = F.col("bins_fell_back")
    corrected = semantics == "corrected"
    out = df.withColumns(
        {
            "exposure_at_default": F.when(fb, F.lit(None).cast("double") if corrected else F.lit(0.0)).otherwise(
                r2(bin_model_probability(weights))
            ),
            "ead_fell_back": fb,
        }
    )
    if corrected:
        out = out.withColumn("ead_amount", F.col("exposure_at_default") * F.col("loan_amount_required"))
    return out


# ---------------------------------------------------------------- loss given default

LGD_REQUIRED = [
    "loan_tenure",
    "interest_rate",
    "employment_length",
    "monthly_loan_installment_amount",
    "existing_loans_amount",
]


def with_loss_given_default(df: DataFrame, semantics: str = "served") -> DataFrame:
    """Add ``loss_given_default_recovery_rate``, ``loss_given_default`` and ``lgd_fell_back``.

    rate = existing_loans_amount / (installment x tenure) x 100. As written, LGD is
    1 - rate (a percentage subtracted from 1), unrounded; corrected mode uses
    1 - rate / 100 clamped to [0, 1]. A missing input gives 0 and 0 (fell back); a
    zero instalment total gives nulls (fell back); a zero rate gives 0 and 0.
    """
    missing = F.lit(False)
    for name in LGD_REQUIRED:
        missing = missing | F.col(name).isNull()
    expected = F.col("monthly_loan_installment_amount") * F.col("loan_tenure")
    rate = F.try_divide(F.col("existing_loans_amount"), expected) * F.lit(100.0)
    if semantics == "corrected":
        lgd = F.least(F.greatest(F.lit(1.0) - rate / F.lit(100.0), F.lit(0.0)), F.lit(1.0))
    else:
        lgd = F.lit(1.0) - rate
    null_d = F.lit(None).cast("double")
    return df.withColumns(
        {
            "loss_given_default_recovery_rate": F.when(missing, F.lit(0.0))
            .when(expected == F.lit(0.0), null_d)
            .when(rate == F.lit(0.0), F.lit(0.0))
            .otherwise(r2(rate)),
            "loss_given_default": F.when(missing, F.lit(0.0))
            .when(expected == F.lit(0.0), null_d)
            .when(rate == F.lit(0.0), F.lit(0.0))
            .otherwise(lgd),
            "lgd_fell_back": missing | (expected == F.lit(0.0)),
        }
    )


# ---------------------------------------------------------------- expected loss and eligibility

EL_THRESHOLD = 0.5


def with_expected_loss(df: DataFrame, semantics: str = "served") -> DataFrame:
    """Add ``expected_loss_v1`` and ``expected_loss_v2``.

    As written: r2(LGD) when the PD flag is set, else 0; null when LGD is null.
    Corrected: PD score x LGD x EAD.
    """
    lgd = F.col("loss_given_default")
    if semantics == "corrected":
        ead = F.col("exposure_at_default")
        el1 = r2(F.col("probability_of_default_score_v1") * lgd * ead)
        el2 = r2(F.col("probability_of_default_score_v2") * lgd * ead)
    else:
        el1 = F.when(lgd.isNull(), F.lit(None).cast("double")).when(
            _is_true(F.col("probability_of_default_flag_v1")), r2(lgd)
        ).otherwise(F.lit(0.0))
        el2 = F.when(lgd.isNull(), F.lit(None).cast("double")).when(
            _is_true(F.col("probability_of_default_flag_v2")), r2(lgd)
        ).otherwise(F.lit(0.0))
    return df.withColumns({"expected_loss_v1": el1, "expected_loss_v2": el2})


def with_loan_eligibility(df: DataFrame, semantics: str = "served") -> DataFrame:
    """Add ``loan_eligibility_flag``.

    As written, a high expected loss (either figure above 0.5) makes the loan
    eligible; corrected mode makes it eligible when neither figure exceeds 0.5.
    """
    hi1 = _is_true(F.col("expected_loss_v1") > F.lit(EL_THRESHOLD))
    hi2 = _is_true(F.col("expected_loss_v2") > F.lit(EL_THRESHOLD))
    if semantics == "corrected":
        known = F.col("expected_loss_v1").isNotNull() & F.col("expected_loss_v2").isNotNull()
        flag = known & ~hi1 & ~hi2
    else:
        flag = hi1 | hi2
    return df.withColumn("loan_eligibility_flag", flag)


# ---------------------------------------------------------------- full assessment

ERROR_ORDER = [
    ("segment", "segment_fell_back"),
    ("pd_v1", "pd_v1_fell_back"),
    ("pd_v2", "pd_v2_fell_back"),
    ("lgd", "lgd_fell_back"),
    ("ead", "ead_fell_back"),
]


def with_assessment(
    df: DataFrame,
    *,
    segment_weights: dict[str, float],
    pd_v1_weights: dict[str, float],
    pd_v2_weights: dict[str, float],
    ead_weights: dict[str, float],
    points: dict[str, float],
    as_of: Column,
    semantics: str = "served",
) -> DataFrame:
    """All measures of an application, each falling back on its own, plus ``errors``."""
    from lendscope.operators.scorecard import with_credit_score, with_scorecard_bins

    out = with_segment_eligibility(df, segment_weights, semantics)
    out = with_pd_v1(out, pd_v1_weights, as_of, semantics)
    out = with_scorecard_bins(out, semantics)
    out = with_pd_v2(out, pd_v2_weights, semantics)
    out = with_credit_score(out, points)
    out = with_loss_given_default(out, semantics)
    out = with_exposure_at_default(out, ead_weights, semantics)
    out = with_expected_loss(out, semantics)
    out = with_loan_eligibility(out, semantics)
    errors = F.array_compact(F.array(*[F.when(F.col(c), F.lit(name)) for name, c in ERROR_ORDER]))
    return out.withColumn("errors", errors)
