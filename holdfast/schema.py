"""Column names and schemas of the tables that the library reads and writes."""

from __future__ import annotations

KEY = "customer_id"
LABEL = "churn_binary"
SEED = 42

ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# The label is stored in its own table so that joins that leak it into a feature are easy to spot.
STORE_TABLES = {
    "customers": ("gender", "senior_citizen", "partner", "dependents", "tenure"),
    "accounts": (
        "contract",
        "paperless_billing",
        "payment_method",
        "monthly_charges",
        "total_charges",
    ),
    "services": ("phone_service", "multiple_lines", "internet_service", *ADD_ONS),
    "churn_status": ("churn",),
}
ATTRIBUTES = tuple(column for columns in STORE_TABLES.values() for column in columns)
RECORD_COLUMNS = (KEY, *ATTRIBUTES)

# CSV export header names for the ID and attributes, in RECORD_COLUMNS order.
EXPORT_HEADER = (
    "customerID",
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Churn",
)

# Schema of a training or test row. row_id is a unique string.
ROW_COLUMNS = ("row_id", LABEL, "features")
ROW_SCHEMA = f"row_id string, {LABEL} int, features array<double>"

NUMBER_TYPES = {
    "senior_citizen": "int",
    "tenure": "int",
    "monthly_charges": "double",
    "total_charges": "double",
}

# Documented values of the categorical columns. Contracts are listed shortest first.
YES_NO = ("Yes", "No")
CONTRACTS = ("Month-to-month", "One year", "Two year")
INTERNET_SERVICES = ("DSL", "Fiber optic", "No")
MANUAL_PAYMENT_METHODS = ("Electronic check", "Mailed check")
PAYMENT_METHODS = (
    *MANUAL_PAYMENT_METHODS,
    "Bank transfer (automatic)",
    "Credit card (automatic)",
)
MAX_TENURE = 1000


def typed_columns(columns: tuple[str, ...]) -> str:
    """Return a DDL schema string for the given store columns."""
    return ", ".join(
        f"{column} {NUMBER_TYPES.get(column, 'string')}" for column in columns
    )


TREE_NODE = "struct<feature string, threshold double, left_node int, right_node int, cover bigint, leaf_value double>"

SCHEMAS = {
    **{
        table: typed_columns((KEY, *columns)) for table, columns in STORE_TABLES.items()
    },
    **dict.fromkeys(
        ("export_lines", "branch_export_lines"),
        "file_name string, line_no bigint, line_text string",
    ),
    "customer_updates": "update_id bigint, exported_at timestamp, "
    + ", ".join(f"{c} string" for c in RECORD_COLUMNS),
    "score_requests": "request_id bigint, requested_at timestamp, customer_id string, payload string",
    "saved_models": "model_name string, intercept double",
    "model_features": (
        "feature string, feature_no int, scaler_mean double, scaler_std double, background double, coefficient double"
    ),
    "model_trees": f"tree_id bigint, model_name string, nodes array<{TREE_NODE}>",
}
