"""Record layouts of the loan data and the model's feature lists.

The acquisition and history layouts are positional: raw delivery files carry
no header, so a field's meaning comes only from its place in the line.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Acquisition layout: 23 fields in delivery order, with the types the jobs use.
ACQUISITION_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("channel", "string"),
    ("seller", "string"),
    ("interest_rate", "double"),
    ("balance", "bigint"),
    ("loan_term", "int"),
    ("origination_date", "string"),
    ("first_payment_date", "string"),
    ("ltv", "int"),
    ("cltv", "int"),
    ("borrower_count", "int"),
    ("dti", "int"),
    ("borrower_credit_score", "int"),
    ("first_time_homebuyer", "string"),
    ("loan_purpose", "string"),
    ("property_type", "string"),
    ("unit_count", "int"),
    ("occupancy_status", "string"),
    ("property_state", "string"),
    ("zip", "string"),
    ("insurance_percentage", "string"),
    ("product_type", "string"),
    ("co_borrower_credit_score", "string"),
]

# Monthly history layout: 26 fields in delivery order, with the types the jobs use.
PERFORMANCE_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("reporting_period", "string"),
    ("servicer_name", "string"),
    ("interest_rate", "string"),
    ("balance", "double"),
    ("loan_age", "int"),
    ("months_to_maturity", "int"),
    ("msa", "string"),
    ("delinquency_status", "string"),
    ("modification_flag", "string"),
    ("zero_balance_code", "string"),
    ("zero_balance_date", "string"),
    ("last_paid_installment_date", "string"),
    ("foreclosure_date", "string"),
    ("disposition_date", "string"),
    ("foreclosure_costs", "string"),
    ("property_repair_costs", "string"),
    ("recovery_costs", "string"),
    ("misc_costs", "string"),
    ("tax_costs", "string"),
    ("sale_proceeds", "string"),
    ("credit_enhancement_proceeds", "string"),
    ("repurchase_proceeds", "string"),
    ("other_foreclosure_proceeds", "string"),
    ("non_interest_bearing_balance", "string"),
    ("principal_forgiveness_balance", "string"),
]

ACQUISITION_COLUMNS = [name for name, _ in ACQUISITION_FIELDS]
PERFORMANCE_COLUMNS = [name for name, _ in PERFORMANCE_FIELDS]

_SPARK_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def struct_of(fields: list[tuple[str, str]]) -> StructType:
    """A nullable Spark schema for a (name, type) layout."""
    return StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in fields])


ACQUISITION_SCHEMA = struct_of(ACQUISITION_FIELDS)
PERFORMANCE_SCHEMA = struct_of(PERFORMANCE_FIELDS)

# Consolidated tables carry the delivery file each row came from.
ACQUISITION_TABLE_SCHEMA = struct_of(ACQUISITION_FIELDS + [("source_file", "string")])
PERFORMANCE_TABLE_SCHEMA = struct_of(PERFORMANCE_FIELDS + [("source_file", "string")])

DELIVERY_LINES_SCHEMA = struct_of(
    [
        ("source_file", "string"),
        ("line_no", "bigint"),
        ("line", "string"),
        ("delivered_at", "timestamp"),
    ]
)

# Date parts added to the training table, in column order.
DATE_PART_COLUMNS = [
    "first_payment_month",
    "first_payment_year",
    "origination_month",
    "origination_year",
]

LABEL = "foreclosure_status"

TRAINING_COLUMNS = ACQUISITION_COLUMNS + DATE_PART_COLUMNS + [LABEL]

# Categorical model inputs, one-hot encoded.
CATEGORICAL_FEATURES = [
    "channel",
    "seller",
    "first_time_homebuyer",
    "loan_purpose",
    "property_type",
    "occupancy_status",
    "property_state",
]

# Numeric model inputs.
NUMERIC_FEATURES = [
    "interest_rate",
    "balance",
    "loan_term",
    "ltv",
    "cltv",
    "borrower_count",
    "dti",
    "borrower_credit_score",
    "unit_count",
    "zip",
    "insurance_percentage",
]

# Order of the 18 inputs in the assembled feature vector.
FEATURE_ORDER = [
    "channel",
    "seller",
    "interest_rate",
    "balance",
    "loan_term",
    "ltv",
    "cltv",
    "borrower_count",
    "dti",
    "borrower_credit_score",
    "first_time_homebuyer",
    "loan_purpose",
    "property_type",
    "unit_count",
    "occupancy_status",
    "property_state",
    "zip",
    "insurance_percentage",
]

# Numeric copies made for the model: source column -> (new column, type).
# insurance_percentage is read as double by default; its truncated integer
# is available as insurance_percentage_int.
FEATURE_CASTS: dict[str, tuple[str, str]] = {
    "interest_rate": ("interest_rate_double", "double"),
    "balance": ("balance_double", "double"),
    "loan_term": ("loan_term_int", "int"),
    "ltv": ("ltv_int", "int"),
    "cltv": ("cltv_int", "int"),
    "borrower_count": ("borrower_count_int", "int"),
    "dti": ("dti_int", "int"),
    "borrower_credit_score": ("borrower_credit_score_int", "int"),
    "unit_count": ("unit_count_int", "int"),
    "zip": ("zip_int", "int"),
    "insurance_percentage": ("insurance_percentage_double", "double"),
}

# Money columns of a liquidated loan's final history row.
COST_COLUMNS = [
    "foreclosure_costs",
    "property_repair_costs",
    "recovery_costs",
    "misc_costs",
    "tax_costs",
]
PROCEEDS_COLUMNS = [
    "sale_proceeds",
    "credit_enhancement_proceeds",
    "repurchase_proceeds",
    "other_foreclosure_proceeds",
]

# Zero-balance codes that end a loan through a liquidation: short sale,
# foreclosure sale, note sale.
DISPOSITION_CODES = ["03", "09", "15"]
PREPAID_CODE = "01"

# Salt and training share of the id-hash split.
SPLIT_SALT = "42"
TRAIN_PERCENT = 70
