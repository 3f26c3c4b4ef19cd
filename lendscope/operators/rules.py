"""Early-warning rule stages and the warning status.

Each stage is a struct of boolean signals. A gated stage that does not run for an
application is a NULL struct; a skipped stage never fails. Stages:

* minimum qualification: PAN and mobile patterns (runs when a mobile is given)
* behaviour: delinquency and existing loans (runs when months since the last
  delinquency is given and non-zero)
* intent: no working checks yet, all signals false
* location: pincode pattern and state list (runs when a pincode is given)
* bureau: credit score above 450 (reported, not used by the status)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import full_match, r2


PAN_RULE = "[A-Z]{5}[0-9]{4}[A-Z]"
# Mobile: optional literal prefix '0/91' as written; corrected reads it as '0' or '91'.
MOBILE_RULE = "(0/91)?[6-9][0-9]{9}"
MOBILE_RULE_CORRECTED = "(0|91)?[6-9][0-9]{9}"
PINCODE_RULE = "[1-9][0-9]{5}"
BUREAU_MIN_SCORE = 450.0
DELINQUENCY_MONTHS_FAIL = 5.0

MIN_QUALIFICATION_FLAGS = [
    "vintage_customer_check_flag",
    "customer_demographics_check_flag",
    "min_transacting_trade_lines_flag",
    "customer_employment_check_flag",
    "customer_mobile_check_flag",
    "overall_min_qualification_check_success",
]
BEHAVIOUR_FLAGS = [
    "monthly_matm_transactions_flag",
    "monthly_cash_withdrawal_flag",
    "debt_flag",
    "delinquency_flag",
    "existing_loans_flag",
    "existing_trade_lines_flag",
    "overall_behavioural_check_success",
]
INTENT_FLAGS = [
    "transaction_location_check_flag",
    "fraudulent_transactions_flag",
    "wilful_defaulter_flag",
    "lawsuits_flag",
    "balance_enquiries_exceeds",
    "overall_intent_elimination_success",
]
LOCATION_FLAGS = [
    "pincode_check_flag",
    "city_check_flag",
    "state_check_flag",
    "address_check_flag",
    "overall_location_elimination_success",
]
BUREAU_FLAGS = [
    "current_loans_exceeds_flag",
    "current_overdue_exceeds_flag",
    "current_outstanding_exceeds_flag",
    "current_balance_check_flag",
    "bureau_score_check_flag",
    "credit_score_check_flag",
    "overall_bureau_elimination_success",
]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _given(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


# ---------------------------------------------------------------- stages


def min_qualification_runs() -> Column:
    return _given(F.col("mobile"))


def min_qualification_signals(semantics: str = "served") -> Column:
    mobile_rule = MOBILE_RULE_CORRECTED if semantics == "corrected" else MOBILE_RULE
    ok = _true(full_match(F.col("pan"), PAN_RULE)) & _true(full_match(F.col("mobile"), mobile_rule))
    values = {f: F.lit(False) for f in MIN_QUALIFICATION_FLAGS}
    values["overall_min_qualification_check_success"] = ok
    return F.struct(*[v.alias(k) for k, v in values.items()])


def behaviour_runs() -> Column:
    m = F.col("months_since_last_delinquency")
    return m.isNotNull() & (m != F.lit(0.0))


def behaviour_signals(fail_months: float = DELINQUENCY_MONTHS_FAIL) -> Column:
    """An older delinquency (``fail_months`` or more) fails the stage, as written."""
    loan_flag = F.col("existing_loan_flag")
    count = F.col("existing_loans_count")
    broken = loan_flag.isNull() | count.isNull()
    delinquent = _true(F.col("months_since_last_delinquency") >= F.lit(fail_months))
    values = {
        "monthly_matm_transactions_flag": F.lit(False),
        "monthly_cash_withdrawal_flag": F.lit(False),
        "debt_flag": F.when(broken, F.lit(False)).otherwise(count >= F.lit(1.0)),
        "delinquency_flag": F.when(broken, F.lit(False)).otherwise(delinquent),
        "existing_loans_flag": F.when(broken, F.lit(False)).otherwise(loan_flag),
        "existing_trade_lines_flag": F.when(broken, F.lit(False)).otherwise(loan_flag),
        "overall_behavioural_check_success": F.when(broken, F.lit(False)).otherwise(~delinquent),
    }
    return F.struct(*[v.alias(k) for k, v in values.items()])


def intent_signals() -> Column:
    return F.struct(*[F.lit(False).alias(f) for f in INTENT_FLAGS])


def location_runs() -> Column:
    return _given(F.col("pincode"))


def location_signals(state_names: list[str], semantics: str = "served") -> Column:
    """State check against the accepted state list, upper-cased on both sides; no trimming."""
    upper_states = sorted({s.upper() for s in state_names})
    state = F.col("state")
    if semantics == "corrected":
        state = F.upper(F.trim(state))
    else:
        state = F.upper(state)
    in_list = _true(state.isin(upper_states)) if upper_states else F.lit(False)
    values = {
        "pincode_check_flag": _true(full_match(F.col("pincode"), PINCODE_RULE)),
        "city_check_flag": in_list,
        "state_check_flag": in_list,
        "address_check_flag": in_list,
        "overall_location_elimination_success": in_list,
    }
    return F.struct(*[v.alias(k) for k, v in values.items()])


def bureau_signals(min_score: float = BUREAU_MIN_SCORE) -> Column:
    """Needs ``credit_score``."""
    values = {f: F.lit(False) for f in BUREAU_FLAGS}
    values["overall_bureau_elimination_success"] = _true(F.col("credit_score") > F.lit(min_score))
    return F.struct(*[v.alias(k) for k, v in values.items()])


def with_rule_signals(df: DataFrame, state_names: list[str], semantics: str = "served") -> DataFrame:
    """Add one struct column per stage; gated stages are NULL when they do not run."""
    cols = {
        "min_qualification": F.when(min_qualification_runs(), min_qualification_signals(semantics)),
        "behaviour": F.when(behaviour_runs(), behaviour_signals()),
        "intent": intent_signals(),
        "location": F.when(location_runs(), location_signals(state_names, semantics)),
    }
    if "credit_score" in df.columns:
        cols["bureau"] = bureau_signals()
    return df.withColumns(cols)


# ---------------------------------------------------------------- loan grade and status


def loan_grade() -> Column:
    """Grade from existing loans: A none; B one of 90,000 or more; C two or more of 350,000 or more; else D."""
    n = F.col("existing_loans_count")
    amount = F.col("existing_loans_amount")
    return (
        F.when(_true(n == F.lit(0.0)), F.lit("A"))
        .when(_true((n == F.lit(1.0)) & (amount >= F.lit(90000.0))), F.lit("B"))
        .when(_true((n >= F.lit(2.0)) & (amount >= F.lit(350000.0))), F.lit("C"))
        .otherwise(F.lit("D"))
    )


def _failed(stage: str, flag: str) -> Column:
    """True when the stage ran and its overall signal is false; a skipped stage never fails."""
    return F.col(stage).isNotNull() & F.col(stage)[flag].eqNullSafe(False)


def warning_conditions(semantics: str = "served") -> dict[str, dict[str, Column]]:
    """What leads to each status: {status: {reason: condition}}, the status that wins first.

    Needs the rule signals and the measures. As written, any non-zero (or
    undefined) recovery rate means 'Defaulted'; corrected mode drops that term.
    """
    rate = F.col("loss_given_default_recovery_rate")
    defaulted = {
        "behaviour": _failed("behaviour", "overall_behavioural_check_success"),
        "loss_given_default": _true(r2(F.col("loss_given_default")) > F.lit(0.5)),
        "recovery_rate": rate.isNull() | (rate != F.lit(0.0)),
        "exposure_at_default": _true(F.col("exposure_at_default") > F.lit(0.5)),
    }
    if semantics == "corrected":
        del defaulted["recovery_rate"]
    return {
        "Upcoming Default": {
            "min_qualification": _failed("min_qualification", "overall_min_qualification_check_success"),
            "location": _failed("location", "overall_location_elimination_success"),
            "pd_v1": _true(F.col("probability_of_default_flag_v1")),
            "pd_v2": _true(F.col("probability_of_default_flag_v2")),
        },
        "Defaulted": defaulted,
    }


def warning_status(semantics: str = "served") -> Column:
    """First match wins: 'Upcoming Default', then 'Defaulted', else 'Credit Worthy'."""
    status = F.lit("Credit Worthy")
    for name, conditions in reversed(warning_conditions(semantics).items()):
        status = F.when(reduce(Column.__or__, conditions.values()), F.lit(name)).otherwise(status)
    return status


def warning_reasons(semantics: str = "served") -> Column:
    """Every condition that holds, whether or not it decided the status."""
    conditions = {reason: condition for group in warning_conditions(semantics).values() for reason, condition in group.items()}
    return F.array_compact(F.array(*[F.when(condition, F.lit(reason)) for reason, condition in conditions.items()]))
