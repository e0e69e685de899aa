"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

ACTIONS = "user_visit_action"
USERS = "user_info"
USER_CHANGES = "user_info_change"
PRODUCTS = "product_info"
CITIES = "city_info"
AD_CLICK_LOG = "ad_click_log"
SESSION_ARCHIVE = "session_archive"
TASKS = "analysis_task"

# Action columns that contain comma-separated lists of IDs.
ID_LISTS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

_PROFILE_COLUMNS = {
    "user_id": "bigint",
    "username": "string",
    "name": "string",
    "age": "int",
    "professional": "string",
    "city": "string",
    "sex": "string",
}

TABLE_COLUMNS: dict[str, dict[str, str]] = {
    ACTIONS: {
        "date": "string",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "string",
        "order_product_ids": "string",
        "pay_category_ids": "string",
        "pay_product_ids": "string",
        "city_id": "bigint",
    },
    USERS: _PROFILE_COLUMNS,
    USER_CHANGES: {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "change_kind": "string",
        **_PROFILE_COLUMNS,
    },
    PRODUCTS: {
        "product_id": "bigint",
        "product_name": "string",
        "extend_info": "string",
    },
    CITIES: {
        "city_id": "bigint",
        "city_name": "string",
        "province_id": "bigint",
        "province_name": "string",
        "area": "string",
    },
    AD_CLICK_LOG: {
        "message_id": "bigint",
        "received_at": "timestamp",
        "message": "string",
    },
    SESSION_ARCHIVE: {"session_id": "string", "full_info": "string"},
    TASKS: {"taskid": "string", "task_param": "string"},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong data type."""


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in TABLE_COLUMNS[table].items()
    )


def validate_schema(table: str, actual_types: Mapping[str, str]) -> None:
    """Fail fast on missing or mistyped columns, which Spark would otherwise fill with nulls or fail on mid-job."""
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in TABLE_COLUMNS[table].items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
