"""Declared schemas of the credit tables.

Applications are read with an explicit schema, never inferred: numbers that are
meant as integers arrive as doubles (a form stores 2 as 2.0), so every number is
DOUBLE and integrality is a validation rule.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 request fields of a loan application, in request order, with their types.
REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("pan", T.StringType()),
    ("gender", T.StringType()),
    ("marital_status", T.StringType()),
    ("education_type", T.StringType()),
    ("employment_type", T.StringType()),
    ("self_employed_flag", T.BooleanType()),
    ("residential_area_type", T.StringType()),
    ("dependents", T.DoubleType()),
    ("annual_income", T.DoubleType()),
    ("loan_amount_required", T.DoubleType()),
    ("loan_tenure", T.DoubleType()),
    ("existing_loan_flag", T.BooleanType()),
    ("existing_loans_count", T.DoubleType()),
    ("existing_home_loan_flag", T.BooleanType()),
    ("date_of_birth", T.StringType()),
    ("grade", T.StringType()),
    ("home_ownership", T.StringType()),
    ("loan_purpose", T.StringType()),
    ("employment_length", T.DoubleType()),
    ("interest_rate", T.DoubleType()),
    ("existing_loans_amount", T.DoubleType()),
    ("monthly_loan_installment_amount", T.DoubleType()),
    ("months_since_last_delinquency", T.DoubleType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("pincode", T.StringType()),
    ("mobile", T.StringType()),
]

REQUEST_FIELD_NAMES = [name for name, _ in REQUEST_FIELDS]

REQUEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REQUEST_FIELDS])

# Application feed: key, arrival time, applicant name, then the request fields.
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
    ]
    + list(REQUEST_SCHEMA.fields)
)

# Result of a full assessment, as stored in the decision log.
ASSESSMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_eligibility_flag", T.BooleanType()),
    ("probability_of_default_score_v1", T.DoubleType()),
    ("probability_of_default_flag_v1", T.BooleanType()),
    ("probability_of_default_score_v2", T.DoubleType()),
    ("probability_of_default_flag_v2", T.BooleanType()),
    ("credit_score", T.DoubleType()),
    ("loss_given_default", T.DoubleType()),
    ("loss_given_default_recovery_rate", T.DoubleType()),
    ("exposure_at_default", T.DoubleType()),
    ("expected_loss_v1", T.DoubleType()),
    ("expected_loss_v2", T.DoubleType()),
    ("loan_eligibility_flag", T.BooleanType()),
]
ASSESSMENT_NAMES = [n for n, _ in ASSESSMENT_FIELDS]
RESULT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ASSESSMENT_FIELDS])

DECISION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("pan", T.StringType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("input_data", REQUEST_SCHEMA, True),
        T.StructField("result_data", RESULT_SCHEMA, True),
        T.StructField("status", T.StringType(), True),
    ]
)

# Home-loan applicant table (training table has TARGET; the test table lacks it).
HOME_LOAN_TEXT_COLUMNS = [
    "NAME_CONTRACT_TYPE",
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "OCCUPATION_TYPE",
]
HOME_LOAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("SK_ID_CURR", T.LongType()),
    ("TARGET", T.IntegerType()),
    ("NAME_CONTRACT_TYPE", T.StringType()),
    ("CODE_GENDER", T.StringType()),
    ("FLAG_OWN_CAR", T.StringType()),
    ("FLAG_OWN_REALTY", T.StringType()),
    ("CNT_CHILDREN", T.DoubleType()),
    ("AMT_INCOME_TOTAL", T.DoubleType()),
    ("AMT_CREDIT", T.DoubleType()),
    ("AMT_ANNUITY", T.DoubleType()),
    ("AMT_GOODS_PRICE", T.DoubleType()),
    ("NAME_INCOME_TYPE", T.StringType()),
    ("NAME_EDUCATION_TYPE", T.StringType()),
    ("OCCUPATION_TYPE", T.StringType()),
    ("DAYS_BIRTH", T.DoubleType()),
    ("DAYS_EMPLOYED", T.DoubleType()),
    ("DAYS_LAST_PHONE_CHANGE", T.DoubleType()),
    ("REGION_RATING_CLIENT", T.DoubleType()),
    ("REGION_RATING_CLIENT_W_CITY", T.DoubleType()),
    ("OWN_CAR_AGE", T.DoubleType()),
    ("EXT_SOURCE_1", T.DoubleType()),
    ("EXT_SOURCE_2", T.DoubleType()),
    ("EXT_SOURCE_3", T.DoubleType()),
    ("COMMONAREA_AVG", T.DoubleType()),
]
HOME_LOAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HOME_LOAN_FIELDS])

# Delinquency (credit history) table: key, label, then the ten model features in model order.
DELINQUENCY_FEATURES = [
    "RevolvingUtilizationOfUnsecuredLines",
    "age",
    "NumberOfTime30_59DaysPastDueNotWorse",
    "DebtRatio",
    "MonthlyIncome",
    "NumberOfOpenCreditLinesAndLoans",
    "NumberOfTimes90DaysLate",
    "NumberRealEstateLoansOrLines",
    "NumberOfTime60_89DaysPastDueNotWorse",
    "NumberOfDependents",
]
DELINQUENCY_LABEL = "SeriousDlqin2yrs"

# Segment (personal loan) tables.
SEGMENT_TEXT_COLUMNS = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
SEGMENT_NUMERIC_COLUMNS = [
    "ApplicantIncome",
    "CoapplicantIncome",
    "LoanAmount",
    "Loan_Amount_Term",
    "Credit_History",
]
