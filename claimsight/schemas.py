"""Declared schemas, keys, domains and source limits of the eight operational tables.

Every table is read under these schemas (never inferred).  Landed copies carry three
landing columns after the source columns: ``_inserted_at`` (first arrival),
``_updated_at`` (last arrival) and ``_deleted`` (soft-delete flag, nullable).
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()
BOOL = T.BooleanType()


def dec(p: int, s: int = 2) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Source columns of each operational table, in source order.
SOURCE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "customers": [
        ("customer_id", LONG), ("first_name", STR), ("last_name", STR), ("date_of_birth", DATE),
        ("gender", STR), ("ssn_hash", STR), ("email", STR), ("phone", STR), ("address_line1", STR),
        ("city", STR), ("state", STR), ("zip_code", STR), ("credit_score", INT), ("occupation", STR),
        ("annual_income", dec(12)), ("created_at", TS), ("updated_at", TS),
    ],
    "underwriters": [
        ("underwriter_id", LONG), ("first_name", STR), ("last_name", STR), ("employee_id", STR),
        ("specialization", STR), ("experience_years", INT), ("approval_limit", dec(14)),
        ("active", INT), ("created_at", TS),
    ],
    "adjusters": [
        ("adjuster_id", LONG), ("first_name", STR), ("last_name", STR), ("employee_id", STR),
        ("region", STR), ("specialization", STR), ("active", INT), ("created_at", TS),
    ],
    "policies": [
        ("policy_id", LONG), ("policy_number", STR), ("customer_id", LONG), ("product_type", STR),
        ("coverage_amount", dec(14)), ("premium_amount", dec(10)), ("deductible", dec(10)),
        ("effective_date", DATE), ("expiration_date", DATE), ("status", STR),
        ("underwriting_status", STR), ("risk_score", dec(5)), ("created_at", TS), ("updated_at", TS),
    ],
    "underwriting_decisions": [
        ("decision_id", LONG), ("policy_id", LONG), ("underwriter_id", LONG), ("decision", STR),
        ("risk_category", STR), ("risk_score", dec(5)), ("premium_adjustment_pct", dec(5)),
        ("conditions", STR), ("notes", STR), ("decision_date", TS), ("review_flag", INT),
        ("created_at", TS),
    ],
    "claims": [
        ("claim_id", LONG), ("claim_number", STR), ("policy_id", LONG), ("customer_id", LONG),
        ("incident_date", DATE), ("reported_date", DATE), ("claim_type", STR), ("description", STR),
        ("estimated_amount", dec(12)), ("approved_amount", dec(12)), ("status", STR),
        ("priority", STR), ("adjuster_id", LONG), ("fraud_flag", INT), ("created_at", TS),
        ("updated_at", TS),
    ],
    "claim_payments": [
        ("payment_id", LONG), ("claim_id", LONG), ("payment_date", DATE), ("amount", dec(12)),
        ("payment_type", STR), ("payment_method", STR), ("payee_name", STR), ("notes", STR),
        ("created_at", TS),
    ],
    "risk_factors": [
        ("factor_id", LONG), ("policy_id", LONG), ("factor_type", STR), ("factor_value", STR),
        ("impact_score", dec(5)), ("source", STR), ("assessed_date", DATE), ("created_at", TS),
    ],
}

LANDING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("_inserted_at", TS_NTZ), ("_updated_at", TS_NTZ), ("_deleted", BOOL),
]

# Tables in load order: parents before children.
TABLES: list[str] = [
    "customers", "underwriters", "adjusters", "policies", "underwriting_decisions",
    "claims", "claim_payments", "risk_factors",
]

# Tables that receive row-level changes from the change feed.
FED_TABLES: list[str] = [
    "customers", "policies", "underwriting_decisions", "claims", "claim_payments", "risk_factors",
]

PRIMARY_KEY: dict[str, str] = {
    "customers": "customer_id", "underwriters": "underwriter_id", "adjusters": "adjuster_id",
    "policies": "policy_id", "underwriting_decisions": "decision_id", "claims": "claim_id",
    "claim_payments": "payment_id", "risk_factors": "factor_id",
}

# Columns the source keeps unique besides the primary key.
UNIQUE_COLUMNS: dict[str, list[str]] = {
    "policies": ["policy_number"], "claims": ["claim_number"],
    "underwriters": ["employee_id"], "adjusters": ["employee_id"],
}

# Columns declared NOT NULL at the source (primary keys included).
NOT_NULL: dict[str, list[str]] = {
    "customers": ["customer_id", "first_name", "last_name", "date_of_birth", "gender", "ssn_hash"],
    "underwriters": ["underwriter_id", "first_name", "last_name", "employee_id", "specialization"],
    "adjusters": ["adjuster_id", "first_name", "last_name", "employee_id", "specialization"],
    "policies": ["policy_id", "policy_number", "customer_id", "product_type", "coverage_amount",
                 "premium_amount", "deductible", "effective_date", "expiration_date", "status",
                 "underwriting_status"],
    "underwriting_decisions": ["decision_id", "policy_id", "underwriter_id", "decision",
                               "risk_category", "decision_date"],
    "claims": ["claim_id", "claim_number", "policy_id", "customer_id", "incident_date",
               "reported_date", "claim_type", "status", "priority"],
    "claim_payments": ["payment_id", "claim_id", "payment_date", "amount", "payment_type",
                       "payment_method"],
    "risk_factors": ["factor_id", "policy_id", "factor_type", "factor_value", "impact_score"],
}

PRODUCTS = ["AUTO", "HOME", "LIFE", "HEALTH", "COMMERCIAL"]
CLAIM_TYPES = ["COLLISION", "THEFT", "FIRE", "WATER", "LIABILITY", "MEDICAL", "PROPERTY"]
CLAIM_STATUSES = ["OPEN", "UNDER_REVIEW", "APPROVED", "DENIED", "SETTLED", "CLOSED"]

# Enumerated domains of the source, by table and column.
ENUMS: dict[str, dict[str, list[str]]] = {
    "customers": {"gender": ["M", "F", "O"]},
    "underwriters": {"specialization": ["AUTO", "HOME", "LIFE", "HEALTH", "COMMERCIAL", "GENERAL"]},
    "adjusters": {"specialization": ["AUTO", "PROPERTY", "LIABILITY", "MEDICAL"]},
    "policies": {
        "product_type": PRODUCTS,
        "status": ["ACTIVE", "EXPIRED", "CANCELLED", "SUSPENDED"],
        "underwriting_status": ["APPROVED", "DECLINED", "REFERRED", "PENDING"],
    },
    "underwriting_decisions": {
        "decision": ["APPROVED", "DECLINED", "REFERRED", "COUNTER_OFFER"],
        "risk_category": ["LOW", "MEDIUM", "HIGH", "VERY_HIGH"],
    },
    "claims": {
        "claim_type": CLAIM_TYPES,
        "status": CLAIM_STATUSES,
        "priority": ["LOW", "MEDIUM", "HIGH", "URGENT"],
    },
    "claim_payments": {
        "payment_type": ["PARTIAL", "FINAL", "SUPPLEMENT"],
        "payment_method": ["CHECK", "ACH", "WIRE"],
    },
}

# Source character limits, by table and column.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"first_name": 100, "last_name": 100, "city": 100, "occupation": 100,
                  "email": 255, "address_line1": 255, "ssn_hash": 64, "phone": 20,
                  "zip_code": 10, "state": 2},
    "underwriters": {"first_name": 100, "last_name": 100, "employee_id": 20},
    "adjusters": {"first_name": 100, "last_name": 100, "employee_id": 20, "region": 50},
    "policies": {"policy_number": 20},
    "claims": {"claim_number": 20},
    "claim_payments": {"payee_name": 255},
    "risk_factors": {"factor_value": 255, "factor_type": 50, "source": 50},
}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("policies", "customer_id", "customers"),
    ("claims", "customer_id", "customers"),
    ("underwriting_decisions", "policy_id", "policies"),
    ("claims", "policy_id", "policies"),
    ("risk_factors", "policy_id", "policies"),
    ("underwriting_decisions", "underwriter_id", "underwriters"),
    ("claims", "adjuster_id", "adjusters"),
    ("claim_payments", "claim_id", "claims"),
]


def source_schema(table: str) -> T.StructType:
    """Schema of a table's source columns (no landing columns)."""
    return _struct(SOURCE_COLUMNS[table])


def landed_schema(table: str) -> T.StructType:
    """Schema of a landed table: source columns followed by the landing columns."""
    return _struct(SOURCE_COLUMNS[table] + LANDING_COLUMNS)


def applied_schema(table: str) -> T.StructType:
    """Schema of a table brought up to date by the change feed: landed columns plus ``_seq``."""
    return _struct(SOURCE_COLUMNS[table] + LANDING_COLUMNS + [("_seq", LONG)])


def source_column_names(table: str) -> list[str]:
    return [n for n, _ in SOURCE_COLUMNS[table]]


CHANGE_EVENTS_SCHEMA = _struct([
    ("_seq", LONG), ("_op", STR), ("_ts", TS_NTZ), ("received_at", TS_NTZ),
    ("source_table", STR), ("row_key", LONG), ("row_image", STR),
])
