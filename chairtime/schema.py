"""Declared schemas and constraint metadata of every table.

Schemas are fixed in advance and never inferred. ``RAW`` is the layout of the
exported files (times of day as text); ``read_table`` turns those times into
integer seconds since midnight. ``CONSTRAINTS`` carries what the database
declared and Parquet does not enforce: allowed values, lengths, foreign keys
and defaults.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, B, D, TS = StringType(), IntegerType(), BooleanType(), DateType(), TimestampType()
MONEY = DecimalType(10, 2)
QTY = DecimalType(18, 4)
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _struct(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


RAW: dict[str, StructType] = {
    "service_categories": _struct(
        ("id", S), ("name", S), ("description", S), ("display_order", I), ("is_active", B),
        ("created_at", TS), ("updated_at", TS),
    ),
    "services": _struct(
        ("id", S), ("category_id", S), ("name", S), ("description", S), ("duration_minutes", I),
        ("price", MONEY), ("is_active", B), ("requires_consultation", B), ("display_order", I),
        ("created_at", TS), ("updated_at", TS),
    ),
    "staff": _struct(
        ("id", S), ("name", S), ("email", S), ("phone", S), ("role", S), ("is_active", B),
        ("hire_date", D), ("created_at", TS), ("updated_at", TS),
    ),
    "staff_schedules": _struct(
        ("id", S), ("staff_id", S), ("day_of_week", I), ("start_time", S), ("end_time", S),
        ("is_available", B), ("created_at", TS), ("updated_at", TS),
    ),
    "product_categories": _struct(
        ("id", S), ("name", S), ("description", S), ("display_order", I),
        ("created_at", TS), ("updated_at", TS),
    ),
    "products": _struct(
        ("id", S), ("name", S), ("description", S), ("category_id", S), ("sku", S), ("barcode", S),
        ("unit_price", MONEY), ("cost_price", MONEY), ("supplier", S), ("brand", S), ("size", S),
        ("color", S), ("image_url", S), ("is_active", B), ("low_stock_threshold", I),
        ("created_at", TS), ("updated_at", TS),
    ),
    "inventory": _struct(
        ("id", S), ("product_id", S), ("current_stock", I), ("reserved_stock", I),
        ("available_stock", I), ("last_restock_date", TS), ("last_sale_date", TS), ("updated_at", TS),
    ),
    "user_roles": _struct(("id", S), ("user_id", S), ("role", S), ("created_at", TS)),
    "customers": _struct(
        ("id", S), ("user_id", S), ("name", S), ("phone", S), ("email", S), ("service", S),
        ("product_used", S), ("product_quantity", QTY), ("service_price", QTY), ("created_at", TS),
    ),
    "appointments": _struct(
        ("id", S), ("customer_id", S), ("staff_id", S), ("service_id", S), ("appointment_date", D),
        ("start_time", S), ("end_time", S), ("status", S), ("notes", S), ("total_price", MONEY),
        ("created_by", S), ("cancelled_at", TS), ("cancellation_reason", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "stock_movements": _struct(
        ("id", S), ("product_id", S), ("movement_type", S), ("quantity", I), ("reference_type", S),
        ("reference_id", S), ("notes", S), ("cost_per_unit", MONEY), ("created_by", S),
        ("created_at", TS),
    ),
    "online_booking_requests": _struct(
        ("id", S), ("customer_name", S), ("customer_email", S), ("customer_phone", S),
        ("service_id", S), ("staff_id", S), ("preferred_date", D), ("preferred_time", S),
        ("notes", S), ("status", S), ("confirmed_at", TS), ("confirmation_token", S),
        ("appointment_id", S), ("created_at", TS), ("updated_at", TS),
    ),
    "staff_services": _struct(("id", S), ("staff_id", S), ("service_id", S), ("is_expert", B), ("created_at", TS)),
    "business_hours": _struct(
        ("id", S), ("day_of_week", I), ("open_time", S), ("close_time", S), ("is_open", B), ("created_at", TS), ("updated_at", TS),
    ),
    "service_addons": _struct(
        ("id", S), ("service_id", S), ("name", S), ("price", MONEY), ("duration_minutes", I), ("is_active", B),
        ("created_at", TS), ("updated_at", TS),
    ),
    "appointment_services": _struct(
        ("id", S), ("appointment_id", S), ("service_id", S), ("price", MONEY), ("duration_minutes", I), ("created_at", TS),
    ),
    "supplier_orders": _struct(
        ("id", S), ("order_number", S), ("supplier_name", S), ("status", S), ("order_date", TS), ("expected_date", TS),
        ("received_date", TS), ("total_amount", MONEY), ("notes", S), ("created_by", S), ("created_at", TS), ("updated_at", TS),
    ),
    "supplier_order_items": _struct(
        ("id", S), ("order_id", S), ("product_id", S), ("quantity", I), ("unit_cost", MONEY), ("total_cost", MONEY),
        ("received_quantity", I), ("created_at", TS),
    ),
    "users": _struct(("id", S), ("email", S), ("created_at", TS), ("last_sign_in_at", TS)),
    "business_info": _struct(
        ("id", S), ("business_name", S), ("phone", S), ("email", S), ("address", S), ("description", S),
        ("opening_hours", _struct(*((day, S) for day in WEEKDAYS))),
        ("social_media", _struct(("facebook", S), ("instagram", S), ("twitter", S))),
        ("created_at", TS), ("updated_at", TS),
    ),
}

# Columns stored as HH:MM[:SS] text and read as integer seconds since midnight.
TIME_COLUMNS: dict[str, list[str]] = {
    "appointments": ["start_time", "end_time"],
    "staff_schedules": ["start_time", "end_time"],
    "online_booking_requests": ["preferred_time"],
    "business_hours": ["open_time", "close_time"],
}


def typed_schema(table: str) -> StructType:
    """The schema after time-of-day text becomes integer seconds."""
    times = set(TIME_COLUMNS.get(table, []))
    return StructType(
        [StructField(f.name, I if f.name in times else f.dataType, True) for f in RAW[table].fields]
    )


# Allowed values of checked columns (NULL always passes a CHECK).
APPOINTMENT_STATUSES = ["scheduled", "confirmed", "in_progress", "completed", "cancelled", "no_show"]
REQUEST_STATUSES = ["pending", "confirmed", "rejected", "cancelled"]
MOVEMENT_TYPES = ["purchase", "sale", "adjustment", "return", "damage"]
INBOUND_MOVEMENT_TYPES = ["purchase", "return"]

ORDER_STATUSES = ["pending", "ordered", "shipped", "received", "cancelled"]
WEEKDAY_NUMBERS = list(range(7))

# Per table: allowed values, maximum lengths, foreign keys (column -> parent table), columns that
# need a value, and groups of columns that no two rows share (rule -> columns). Parents that grow
# with the business come last: a key that has been checked is not shuffled to the next parent.
CONSTRAINTS: dict[str, dict] = {
    "appointments": {
        "allowed": {"status": APPOINTMENT_STATUSES},
        "lengths": {"status": 20},
        "foreign_keys": {"staff_id": "staff", "service_id": "services", "customer_id": "customers"},
        "not_null": ["appointment_date", "start_time", "end_time"],
    },
    "stock_movements": {
        "allowed": {"movement_type": MOVEMENT_TYPES},
        "lengths": {},
        "foreign_keys": {"product_id": "products"},
        "not_null": ["movement_type", "quantity"],
    },
    "online_booking_requests": {
        "allowed": {"status": REQUEST_STATUSES},
        "lengths": {"customer_name": 200, "customer_email": 255, "customer_phone": 20},
        "foreign_keys": {"service_id": "services", "staff_id": "staff", "appointment_id": "appointments"},
        "not_null": ["customer_name", "customer_email", "customer_phone", "preferred_date", "preferred_time"],
    },
    "service_categories": {"lengths": {"name": 100}, "not_null": ["name"]},
    "services": {
        "lengths": {"name": 200},
        "foreign_keys": {"category_id": "service_categories"},
        "not_null": ["name", "duration_minutes", "price"],
    },
    "staff": {
        "lengths": {"name": 200, "email": 255, "phone": 20, "role": 50},
        "not_null": ["name", "email"],
        "unique": {"unique_email": ["email"]},
    },
    "staff_schedules": {
        "allowed": {"day_of_week": WEEKDAY_NUMBERS},
        "foreign_keys": {"staff_id": "staff"},
        "not_null": ["day_of_week", "start_time", "end_time"],
        "unique": {"unique_staff_day": ["staff_id", "day_of_week"]},
    },
    "product_categories": {"not_null": ["name"]},
    "products": {
        "foreign_keys": {"category_id": "product_categories"},
        "not_null": ["name", "unit_price"],
        "unique": {"unique_sku": ["sku"]},
    },
    "inventory": {
        "foreign_keys": {"product_id": "products"},
        "not_null": ["current_stock"],
        "unique": {"unique_product_id": ["product_id"]},
    },
    "user_roles": {"foreign_keys": {"user_id": "users"}, "not_null": ["role"], "unique": {"unique_user_id": ["user_id"]}},
    "users": {},
    "business_info": {"lengths": {"business_name": 200, "phone": 20, "email": 255}, "not_null": ["business_name"]},
    "staff_services": {
        "foreign_keys": {"staff_id": "staff", "service_id": "services"},
        "unique": {"unique_staff_service": ["staff_id", "service_id"]},
    },
    "business_hours": {
        "allowed": {"day_of_week": WEEKDAY_NUMBERS},
        "not_null": ["day_of_week", "open_time", "close_time"],
        "unique": {"unique_day_of_week": ["day_of_week"]},
    },
    "service_addons": {"lengths": {"name": 200}, "foreign_keys": {"service_id": "services"}, "not_null": ["name", "price"]},
    "appointment_services": {
        "foreign_keys": {"service_id": "services", "appointment_id": "appointments"},
        "not_null": ["price", "duration_minutes"],
    },
    "supplier_orders": {
        "allowed": {"status": ORDER_STATUSES},
        "not_null": ["order_number", "supplier_name"],
        "unique": {"unique_order_number": ["order_number"]},
    },
    "supplier_order_items": {
        "foreign_keys": {"product_id": "products", "order_id": "supplier_orders"},
        "not_null": ["quantity", "unit_cost"],
    },
}

# Column defaults applied to rows that do not carry the column at all.
# "now" and "today" are the caller's clock; "new_id" is a fresh key.
DEFAULTS: dict[str, dict] = {
    "appointments": {
        "id": "new_id", "status": "scheduled", "notes": None, "total_price": None,
        "created_by": None, "cancelled_at": None, "cancellation_reason": None,
        "created_at": "now", "updated_at": "now",
    },
    "online_booking_requests": {
        "id": "new_id", "notes": None, "status": "pending", "confirmed_at": None,
        "confirmation_token": "new_id", "appointment_id": None,
        "created_at": "now", "updated_at": "now",
    },
    "products": {
        "id": "new_id", "is_active": True, "low_stock_threshold": 10,
        "created_at": "now", "updated_at": "now",
    },
    "services": {
        "id": "new_id", "duration_minutes": 30, "is_active": True, "requires_consultation": False,
        "display_order": 0, "created_at": "now", "updated_at": "now",
    },
    "stock_movements": {"id": "new_id", "created_at": "now"},
    "customers": {"id": "new_id", "created_at": "now"},
    "user_roles": {"id": "new_id", "role": "user", "created_at": "now"},
    "staff": {
        "id": "new_id", "role": "Nail Technician", "is_active": True, "hire_date": "today",
        "created_at": "now", "updated_at": "now",
    },
    "staff_services": {"id": "new_id", "is_expert": False, "created_at": "now"},
    "staff_schedules": {"id": "new_id", "is_available": True, "created_at": "now", "updated_at": "now"},
    "business_hours": {"id": "new_id", "is_open": True, "created_at": "now", "updated_at": "now"},
    "service_categories": {"id": "new_id", "display_order": 0, "is_active": True, "created_at": "now", "updated_at": "now"},
    "service_addons": {"id": "new_id", "duration_minutes": 0, "is_active": True, "created_at": "now", "updated_at": "now"},
    "appointment_services": {"id": "new_id", "created_at": "now"},
    "product_categories": {"id": "new_id", "display_order": 0, "created_at": "now", "updated_at": "now"},
    "inventory": {"id": "new_id", "current_stock": 0, "reserved_stock": 0, "available_stock": 0, "updated_at": "now"},
    "supplier_orders": {"id": "new_id", "status": "pending", "order_date": "now", "created_at": "now", "updated_at": "now"},
    "supplier_order_items": {"id": "new_id", "received_quantity": 0, "created_at": "now"},
}
