"""Explicit schemas for the source tables. Types are never inferred from data."""

from collections.abc import Mapping

Schema = Mapping[str, str]

SOURCE_TABLES: dict[str, Schema] = {
    "subscriptions": {"id": "bigint", "fee": "decimal(12,2)"},
    "user_subscriptions": {
        "id": "bigint",
        "user_id": "bigint",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "cancelled_at": "timestamp_ntz",
        "is_trial": "int",
        "subscription_id": "bigint",
        "promo_id": "bigint",
    },
    "meal_orders": {
        "id": "bigint",
        "schedule_on": "timestamp_ntz",
        "status": "int",
        "user_subscription_id": "bigint",
    },
    "order_details": {
        "order_id": "bigint",
        "user_delivery_time": "string",
        "total_saving": "decimal(12,2)",
    },
    "order_issue": {
        "order_id": "bigint",
        "issue_id": "bigint",
        "created_at": "timestamp_ntz",
        "note": "string",
    },
    "meal_ratings": {
        "order_id": "bigint",
        "rating": "double",
        "created_at": "timestamp_ntz",
        "remark": "string",
    },
    "order_histories": {
        "order_id": "bigint",
        "status": "int",
        "expected_time": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    },
}

# Only the columns that training and scoring read, so exports may omit the others.
FEATURE_SOURCES: dict[str, Schema] = {
    **SOURCE_TABLES,
    "order_issue": {"order_id": "bigint", "issue_id": "bigint"},
    "meal_ratings": {"order_id": "bigint", "rating": "double"},
}

# Scoring doesn't filter out promotional periods, so it doesn't need promo_id.
SCORING_SOURCES: dict[str, Schema] = {
    table: {name: dtype for name, dtype in schema.items() if name != "promo_id"}
    for table, schema in FEATURE_SOURCES.items()
}

# Tables owned by the retention team. These are not included in snapshots.
OUTREACH_TABLES: dict[str, Schema] = {
    "outreach_flags": {
        "user_subscription_id": "bigint",
        "flagged_on": "timestamp_ntz",
        "priority": "int",
    },
    "outreach_contacts": {
        "user_subscription_id": "bigint",
        "contacted_at": "timestamp_ntz",
        "offer": "string",
    },
}

EXTRACT_LINES: Schema = {
    "line_id": "bigint",
    "region": "string",
    "run_id": "string",
    "run_at": "timestamp_ntz",
    "header_line": "string",
    "data_line": "string",
}


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so it can contain spaces, dots and other special characters."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def source_table_name(table: str) -> str:
    """Return the table's name in the operational database."""
    return "orders" if table == "meal_orders" else table
