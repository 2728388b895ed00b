"""Schemas and accepted values for the shop's raw tables, feeds and lookup tables."""

from __future__ import annotations

from martwright.sources.declared import Source

# The values that the shop's source systems are known to send.
ORDER_STATUSES = ("placed", "shipped", "completed", "returned", "cancelled")
EVENT_TYPES = ("page_view", "search", "add_to_cart", "checkout")
PAYMENT_METHODS = ("bank_transfer", "credit_card", "debit_card", "gift_card", "pix")

_LOAD_METADATA_SCHEMA = "_synced_at timestamp, _batch_day int"
_CUSTOMER_SCHEMA = (
    "id bigint, first_name string, last_name string, email string, address string, city string, "
    "country_code string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
_ORDER_SCHEMA = (
    "id bigint, customer_id bigint, status string, ordered_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)
_PRODUCT_SCHEMA = (
    "id bigint, name string, category string, price_cents int, created_at timestamp_ntz"
)
_ORDER_ITEM_SCHEMA = (
    "id bigint, order_id bigint, product_id bigint, quantity int, unit_price_cents int"
)
_PAYMENT_SCHEMA = "id bigint, order_id bigint, payment_method string, amount_cents int, paid_at timestamp_ntz"
_EVENT_SCHEMA = "id bigint, customer_id bigint, event_type string, page string, event_ts timestamp_ntz"

# One row per id. The source overwrites customers and orders in place.
RAW_TABLES = {
    "raw_customers": f"{_CUSTOMER_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "raw_products": f"{_PRODUCT_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "raw_orders": f"{_ORDER_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "raw_order_items": f"{_ORDER_ITEM_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "raw_payments": f"{_PAYMENT_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "raw_events": f"{_EVENT_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
}

# Every delivered record. For a given id, a higher sync_id means a later delivery.
FEEDS = {
    "order_syncs": f"sync_id bigint, {_ORDER_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "customer_syncs": f"sync_id bigint, {_CUSTOMER_SCHEMA}, _deleted boolean, {_LOAD_METADATA_SCHEMA}",
    "event_lines": f"line_id bigint, file_name string, line_text string, {_LOAD_METADATA_SCHEMA}",
}

# Maintained manually. The first column is the lookup key.
LOOKUPS = {
    "country_codes": "country_code string, country_name string, region string",
    "payment_methods": "payment_method string, display_name string, fee_percent decimal(5,2)",
}

SOURCES = {
    name: Source(name, schema)
    for name, schema in (RAW_TABLES | FEEDS | LOOKUPS).items()
}

# The business columns of the two mutable tables.
ORDER_COLUMNS = tuple(column.split()[0] for column in _ORDER_SCHEMA.split(", "))
CUSTOMER_COLUMNS = tuple(column.split()[0] for column in _CUSTOMER_SCHEMA.split(", "))
