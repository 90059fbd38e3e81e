"""The loan table: 42 columns of the loan file plus two delivery columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The loan file's columns, in file order, with their Spark types.
LOAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("loan_id", T.LongType()),
    ("user_id", T.LongType()),
    ("total_loan", T.DoubleType()),
    ("year_of_loan", T.IntegerType()),
    ("interest", T.DoubleType()),
    ("monthly_payment", T.DoubleType()),
    ("class", T.StringType()),
    ("sub_class", T.StringType()),
    ("work_type", T.StringType()),
    ("employer_type", T.StringType()),
    ("industry", T.StringType()),
    ("work_year", T.StringType()),
    ("house_exist", T.DoubleType()),
    ("house_loan_status", T.DoubleType()),
    ("censor_status", T.IntegerType()),
    ("marriage", T.DoubleType()),
    ("offsprings", T.DoubleType()),
    ("issue_date", T.StringType()),
    ("use", T.DoubleType()),
    ("post_code", T.DoubleType()),
    ("region", T.DoubleType()),
    ("debt_loan_ratio", T.DoubleType()),
    ("del_in_18month", T.DoubleType()),
    ("scoring_low", T.DoubleType()),
    ("scoring_high", T.DoubleType()),
    ("pub_dero_bankrup", T.DoubleType()),
    ("early_return", T.DoubleType()),
    ("early_return_amount", T.DoubleType()),
    ("early_return_amount_3mon", T.DoubleType()),
    ("recircle_b", T.DoubleType()),
    ("recircle_u", T.DoubleType()),
    ("initial_list_status", T.DoubleType()),
    ("earlies_credit_mon", T.StringType()),
    ("title", T.DoubleType()),
    ("policy_code", T.DoubleType()),
    ("f0", T.DoubleType()),
    ("f1", T.DoubleType()),
    ("f2", T.DoubleType()),
    ("f3", T.DoubleType()),
    ("f4", T.DoubleType()),
    ("f5", T.DoubleType()),
    ("is_default", T.IntegerType()),
]

LOAN_COLUMNS: list[str] = [name for name, _ in LOAN_FIELDS]
LOAN_TYPES: dict[str, T.DataType] = dict(LOAN_FIELDS)

# Delivery columns added when a record lands.
DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("received_at", T.TimestampType()),
    ("source_file", T.StringType()),
]

LOAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOAN_FIELDS])
RECORD_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LOAN_FIELDS + DELIVERY_FIELDS]
)

LABEL = "is_default"
KEY = "loan_id"

# The five category columns the models index by frequency.
CATEGORY_COLUMNS: list[str] = ["class", "sub_class", "work_type", "employer_type", "industry"]

# Columns that never reach a model: identifiers, raw categories and the label.
NON_FEATURE_COLUMNS: list[str] = ["loan_id", "user_id", *CATEGORY_COLUMNS, LABEL]

# The 34 numeric model inputs, in table order (text dates and tenure decoded).
MODEL_INPUTS: list[str] = [c for c in LOAN_COLUMNS if c not in NON_FEATURE_COLUMNS]

# Decoded types of the three text inputs.
DECODED_TEXT_INPUTS = {"work_year": T.IntegerType(), "issue_date": T.IntegerType(),
                       "earlies_credit_mon": T.IntegerType()}

# Column sets of the change feed's nine-column loan view.
CHANGE_VALUE_COLUMNS: list[str] = [
    "user_id", "total_loan", "interest", "monthly_payment",
    "year_of_loan", "work_year", "industry", "is_default",
]

SCORE_MODELS: list[str] = ["decision_tree", "logistic_regression", "random_forest"]
