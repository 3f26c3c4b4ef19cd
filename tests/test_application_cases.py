"""Boundary cases of validation, bins, risk measures, rules and status, on
made-up applications (invented identifiers and values, for the tests only)."""

import datetime

import pytest
from pyspark.sql import functions as F

from lendscope.functions import age_in_years, parse_day_month_year, r2
from lendscope.operators import rules as R
from lendscope.operators.applications import validate
from lendscope.operators.risk import with_loss_given_default, with_pd_v1
from lendscope.operators.scorecard import with_credit_score, with_scorecard_bins
from lendscope.schemas import APPLICATION_SCHEMA

# A made-up valid application; tests override single fields.
BASE = dict(
    application_id=1,
    submitted_at=datetime.datetime(2026, 1, 1),
    first_name="Test",
    last_name="Person",
    pan="ABCDE1234F",
    gender="MALE",
    marital_status="MARRIED",
    education_type="GRADUATE",
    employment_type="PRIVATE SECTOR",
    self_employed_flag=False,
    residential_area_type="URBAN",
    dependents=1.0,
    annual_income=1_000_000.0,
    loan_amount_required=200_000.0,
    loan_tenure=36.0,
    existing_loan_flag=True,
    existing_loans_count=1.0,
    existing_home_loan_flag=False,
    date_of_birth="1-8-1991",
    grade="B",
    home_ownership="OWN",
    loan_purpose="DEBT",
    employment_length=3.0,
    interest_rate=10.0,
    existing_loans_amount=10_000.0,
    monthly_loan_installment_amount=1000.0,
    months_since_last_delinquency=10.0,
    address="1 Example Road",
    city="Pune",
    state="Maharashtra",
    pincode="411001",
    mobile="9000000000",
)


def apps(spark, *overrides):
    rows = []
    for i, o in enumerate(overrides):
        row = dict(BASE, application_id=i + 1)
        row.update(o)
        rows.append(tuple(row[f] for f in APPLICATION_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, APPLICATION_SCHEMA)


def by_id(df, col):
    return {r["application_id"]: r[col] for r in df.select("application_id", col).collect()}


def test_r2_rounds_half_to_even(spark):
    got = spark.range(1).select(r2(F.lit(0.125)).alias("a"), r2(F.lit(0.135)).alias("b"), r2(F.lit(-26.775)).alias("c")).first()
    assert got["a"] == 0.12
    assert got["c"] == -26.78


def test_dates(spark):
    df = spark.createDataFrame([("1-8-1991",), ("01-08-1991",), ("31-02-1990",), ("1991-08-01",), (" 1-8-1991",), ("29-02-1992",), ("1/8/1991",), (None,)], "s string")
    out = [r["d"] for r in df.select(parse_day_month_year(F.col("s")).alias("d")).collect()]
    assert out == [datetime.date(1991, 8, 1), datetime.date(1991, 8, 1), None, None, None, datetime.date(1992, 2, 29), None, None]
    ages = df.select(age_in_years(F.col("s"), F.lit("2026-07-01").cast("date")).alias("a")).collect()
    assert ages[0]["a"] == 34 and ages[2]["a"] is None


def test_validation_codes(spark):
    df = apps(
        spark,
        {},
        {"pan": "abcde1234f"},
        {"pan": " ABCDE1234F "},
        {"pan": "ABCDE12345"},
        {"pan": "ABCDE1234FG"},
        {"pan": "   "},
        {"gender": "Male"},
        {"employment_type": "SELF EMPLOYED"},
        {"dependents": 1.5},
        {"interest_rate": 21.6},
        {"months_since_last_delinquency": 61.0},
        {"months_since_last_delinquency": 2.5},
        {"date_of_birth": "31-02-1990"},
        {"address": "x" * 256},
        {"mobile": None, "state": None},
    )
    errors = by_id(validate(df), "errors")
    assert errors[1] == []
    assert errors[2] == []  # any case passes validation
    assert errors[3] == []  # outer white space is ignored
    assert errors[4] == ["pan:format"]
    assert errors[5] == ["pan:too_long"]
    assert errors[6] == ["pan:blank"]
    assert errors[7] == ["gender:choice"]
    assert errors[8] == ["employment_type:choice"]
    assert errors[9] == ["dependents:integer"]
    assert errors[10] == ["interest_rate:range"]
    assert errors[11] == ["months_since_last_delinquency:range"]
    assert errors[12] == ["months_since_last_delinquency:integer"]
    assert errors[13] == ["date_of_birth:format"]
    assert errors[14] == ["address:too_long"]
    assert errors[15] == ["state:null", "mobile:null"]


def test_bins_boundaries(spark):
    df = apps(
        spark,
        {"interest_rate": 9.5},
        {"interest_rate": 12.05},
        {"interest_rate": 21.5},
        {"months_since_last_delinquency": 0.0},
        {"months_since_last_delinquency": 58.0},
        {"annual_income": 2_280_000.0},
        {"annual_income": 2_280_038.0},
        {"annual_income": 2_280_076.0},
        {"loan_tenure": 120.0},
        {"employment_length": None},
    )
    bins = by_id(with_scorecard_bins(df), "bins")
    rate = {k: [b for b in v if b.startswith("int_rate")] for k, v in bins.items()}
    assert rate[1] == ["int_rate:<9.548", "int_rate:9.548-12.025"]
    assert rate[2] == []
    assert rate[3] == ["int_rate:15.74-20.281"]
    mths = {k: [b for b in v if b.startswith("mths")] for k, v in bins.items()}
    assert mths[4] == ["mths_since_last_delinq:>=57"]
    assert mths[5] == []
    inc = {k: [b for b in v if b.startswith("annual_inc")] for k, v in bins.items()}
    assert inc[6] == ["annual_inc:20K-30K"] and inc[7] == [] and inc[8] == ["annual_inc:30K-40K"]
    assert "term:36" in bins[9] and "term:36" not in bins[1]
    assert bins[10] == []


def test_credit_score_counts_repeated_names(spark):
    df = with_scorecard_bins(apps(spark, {}))
    points = {"grade:B": 132.0 + 12.0, "home_ownership:OWN": 50.0, "Intercept": 310.0}
    got = with_credit_score(df, points).first()
    assert got["credit_score"] == 132.0 + 12.0 + 50.0


def test_loss_given_default_cases(spark):
    df = apps(
        spark,
        {"existing_loans_amount": 0.0},
        {"existing_loans_amount": 90.0},
        {"monthly_loan_installment_amount": 0.0},
        {"interest_rate": None},
        {"existing_loans_amount": 200000.0, "monthly_loan_installment_amount": 19999.9, "loan_tenure": 180.0},
    )
    out = with_loss_given_default(df)
    rate, lgd = by_id(out, "loss_given_default_recovery_rate"), by_id(out, "loss_given_default")
    assert (rate[1], lgd[1]) == (0.0, 0.0)
    assert rate[2] == 0.25 and abs(lgd[2] - 0.75) < 1e-12
    assert (rate[3], lgd[3]) == (None, None)
    assert (rate[4], lgd[4]) == (0.0, 0.0)
    assert rate[5] == 5.56 and abs(lgd[5] - (-4.555583333472222)) < 1e-9


def test_pd_flag_threshold(spark):
    # With only an intercept, the served score is r2(1 / (1 + exp(b))).
    import math

    df = apps(spark, {}, {})
    b_low = math.log(1 / 0.654 - 1)
    b_high = math.log(1 / 0.656 - 1)
    low = with_pd_v1(df, {"(intercept)": b_low}, F.lit("2026-07-01").cast("date")).first()
    high = with_pd_v1(df, {"(intercept)": b_high}, F.lit("2026-07-01").cast("date")).first()
    assert low["probability_of_default_flag_v1"] is False
    assert high["probability_of_default_flag_v1"] is True


@pytest.mark.parametrize(
    "mobile,ok", [("9000000000", True), ("919000000000", False), ("0/919000000000", True), ("+919000000000", False)]
)
def test_mobile_rule(spark, mobile, ok):
    got = apps(spark, {"mobile": mobile}).select(R.min_qualification_signals().alias("s")).first()["s"]
    assert got["overall_min_qualification_check_success"] is ok


def test_behaviour_and_location_rules(spark):
    df = apps(
        spark,
        {"months_since_last_delinquency": 0.0},
        {"months_since_last_delinquency": 4.0},
        {"months_since_last_delinquency": 5.0},
        {"state": "goa"},
        {"state": "Daman and Diu"},
        {"state": "Goa "},
    )
    states = ["GOA", "MAHARASHTRA", "DADRA AND NAGAR HAVELI AND DAMAN AND DIU"]
    out = R.with_rule_signals(df, states)
    beh = by_id(out, "behaviour")
    assert beh[1] is None
    assert beh[2]["overall_behavioural_check_success"] is True
    assert beh[3]["overall_behavioural_check_success"] is False
    loc = by_id(out, "location")
    assert loc[4]["overall_location_elimination_success"] is True
    assert loc[5]["overall_location_elimination_success"] is False
    assert loc[6]["overall_location_elimination_success"] is False


def test_grade_and_bureau(spark):
    df = apps(
        spark,
        {"existing_loans_count": 0.0, "existing_loans_amount": 0.0},
        {"existing_loans_count": 1.0, "existing_loans_amount": 90000.0},
        {"existing_loans_count": 1.0, "existing_loans_amount": 89999.0},
        {"existing_loans_count": 2.0, "existing_loans_amount": 350000.0},
        {"existing_loans_count": None},
    )
    grades = by_id(df.withColumn("g", R.loan_grade()), "g")
    assert [grades[i] for i in range(1, 6)] == ["A", "B", "D", "C", "D"]
    scores = spark.createDataFrame([(450.0,), (451.0,)], "credit_score double")
    got = [r["s"]["overall_bureau_elimination_success"] for r in scores.select(R.bureau_signals().alias("s")).collect()]
    assert got == [False, True]


def test_status_first_match(spark):
    # Recorded decisions: valid mobile -> Defaulted (non-zero recovery rate); 11-digit mobile -> Upcoming Default.
    from lendscope.operators.risk import with_assessment

    df = apps(
        spark,
        {"existing_loans_count": 1.0, "existing_loans_amount": 10000.0, "monthly_loan_installment_amount": 1000.0,
         "loan_tenure": 36.0, "months_since_last_delinquency": 0.0},
        {"existing_loans_count": 1.0, "existing_loans_amount": 10000.0, "monthly_loan_installment_amount": 1000.0,
         "loan_tenure": 36.0, "months_since_last_delinquency": 0.0, "mobile": "90000000001"},
    )
    scored = with_assessment(
        df.withColumn("grade", R.loan_grade()),
        segment_weights={}, pd_v1_weights={"(intercept)": 5.0}, pd_v2_weights={"(intercept)": -5.0},
        ead_weights={"(intercept)": -5.0}, points={}, as_of=F.lit("2026-07-01").cast("date"),
    )
    out = R.with_rule_signals(scored, ["MAHARASHTRA"]).withColumn("status", R.warning_status())
    status = by_id(out, "status")
    assert status == {1: "Defaulted", 2: "Upcoming Default"}
    rates = by_id(out, "loss_given_default_recovery_rate")
    assert rates[1] == 27.78
