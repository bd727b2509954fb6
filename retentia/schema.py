"""Column contracts of the account tables.

The raw extract keeps every business column as text so that one bad cell can
never fail a load; the clean table is typed, banded and labelled.  Domains are
the closed value sets each label column may hold after cleaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "customerID"

# The 21 business columns of an account export, in export (header) order.
RAW_COLUMNS = [
    "customerID",
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
]

NUMERIC_TEXT_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges"]

# Label columns: every text column but the key and the numeric ones.
LABEL_COLUMNS = [c for c in RAW_COLUMNS if c != KEY and c not in NUMERIC_TEXT_COLUMNS]

YES_NO = ["Yes", "No"]
ADDON_VALUES = ["Yes", "No", "No internet service"]

# Allowed values of each label column after cleaning.
DOMAINS: dict[str, list[str]] = {
    "gender": ["Male", "Female"],
    "SeniorCitizen": ["Yes", "No"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ADDON_VALUES,
    "OnlineBackup": ADDON_VALUES,
    "DeviceProtection": ADDON_VALUES,
    "TechSupport": ADDON_VALUES,
    "StreamingTV": ADDON_VALUES,
    "StreamingMovies": ADDON_VALUES,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "PaymentMethod": [
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ],
    "Churn": YES_NO,
}

# As stored in the raw extract the senior flag is 0/1; every other label
# column stores its clean domain.
RAW_DOMAINS: dict[str, list[str]] = {**DOMAINS, "SeniorCitizen": ["0", "1"]}

PROTECTIVE_ADDONS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport"]
ALL_ADDONS = PROTECTIVE_ADDONS + ["StreamingTV", "StreamingMovies"]

TENURE_BANDS = ["0-12 months", "13-24 months", "25-48 months", "49-72 months"]
UNKNOWN_BAND = "Unknown"

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [
        T.StructField("extracted_at", T.TimestampType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)


def _clean_type(name: str) -> T.DataType:
    if name == "tenure":
        return T.IntegerType()
    if name in ("MonthlyCharges", "TotalCharges"):
        return MONEY
    return T.StringType()


CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, _clean_type(c), c != KEY) for c in RAW_COLUMNS]
    + [
        T.StructField("tenure_band", T.StringType(), False),
        T.StructField("Churn_Binary", T.IntegerType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
