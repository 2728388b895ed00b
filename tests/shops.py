"""Build small source folders for tests. All names, addresses and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.plans.declarations import SOURCES
from martwright.plans.quality.operations import RUN_RESULTS

SCHEMAS = {source.name: source.schema for source in (*SOURCES.values(), RUN_RESULTS)}

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(16,2)": pa.decimal128(16, 2),
}
SYNCED = datetime(2026, 8, 29, 23, tzinfo=UTC)
_DEFAULTS = {"_synced_at": SYNCED, "_batch_day": 1, "_deleted": False}
MAX_INT32 = 2**31 - 1


def at(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    """Return a timezone-naive timestamp on the given load day."""
    return datetime(2026, 6, 30) + timedelta(
        days=day, hours=hour, minutes=minute, seconds=second
    )


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null, except load metadata, which has defaults."""
    arrow_schema = pa.schema(
        (name, _TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    )
    records = (
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist([_DEFAULTS | row for row in records], arrow_schema)


def write_shop(folder: Path, **tables: list) -> str:
    """Write all source tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_source_file(folder: Path, table_name: str, rows: list) -> str:
    """Atomically add a Parquet part file to a table's directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(arrow_table(SCHEMAS[table_name], rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"part-{part_number}.parquet")
    return str(folder)


def valid_tables() -> dict[str, list]:
    """Return source tables that pass every data quality check."""
    customers = [
        (1, "ada", "KELL", "ada@shop.example", "1 Oak Row", "Orb", "qa", at(1), at(1)),
        (2, "bo", "lund", "bo@shop.example", "2 Elm Row", "Vel", "QA", at(1), at(1)),
    ]
    orders = [
        (10, 1, "Placed", at(1, 9), at(1, 9)),
        (11, 2, "completed", at(1, 10), at(1, 11)),
    ]
    return {
        "raw_customers": customers,
        "raw_products": [(5, "Lamp", "lanterns", 2000, at(1))],
        "raw_orders": orders,
        "raw_order_items": [(100, 10, 5, 2, 2000), (101, 11, 5, 1, 1800)],
        "raw_payments": [
            (200, 10, "PIX", 4000, at(1, 9)),
            (201, 11, "pix", 1800, at(1, 10)),
        ],
        "raw_events": [
            (300, 1, "page_view", "/home", at(1, 8)),
            (301, None, "search", "/find", at(2, 8), SYNCED, 2),
        ],
        "order_syncs": [
            *((n, *order) for n, order in enumerate(orders)),
            (2, 10, 1, "cancelled", at(1, 9), at(2, 9), SYNCED, 2),
        ],
        "customer_syncs": [
            *((n, *customer) for n, customer in enumerate(customers)),
            (
                2,
                *customers[0][:4],
                "9 Ash Row",
                "Tov",
                "QA",
                at(1),
                at(2, 7),
                False,
                SYNCED,
                2,
            ),
        ],
        "country_codes": [("QA", "Quoria", "North")],
        "payment_methods": [("pix", "Instant", Decimal("1.00"))],
    }


def edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate source tables from small edge-case pools to cover ties, nulls and boundary values.

    CDC sequence numbers deliberately do not increase with the load day.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp() -> datetime | None:
        edge_cases = [
            None,
            None,
            datetime(2026, 3, 8, 2, 30),
            datetime(1969, 12, 31, 23, 45),
            at(900),
        ]
        day = choice([0, 1, 15, 30, 32, 47, 55, 56, 57, 58, 59, 60, 61, 63])
        timestamp = at(
            day,
            choice([0, 0, 2, 12, 23]),
            choice([0, 0, 30, 59]),
            choice([0, 0, 1e-6, 59.9]),
        )
        return choice(edge_cases) if rng.random() < 0.12 else timestamp

    def make_skewed_timestamp() -> datetime | None:
        peak_time = at(
            choice([56, 57]),
            choice([0, 1, 23]),
            choice([0, 30, 59]),
            choice([0, 0, 1e-6]),
        )
        return peak_time if rng.random() < 0.5 else make_timestamp()

    def make_load_metadata() -> tuple[datetime, int]:
        day = choice([-1, 0, 1, 20, 21, 30, 30, 31, 40, 56, 57, 58, 59, 60, 61, 63, 64])
        return SYNCED + timedelta(microseconds=choice([0, -1, -(10**6)])), day

    def sample_key(ids: list[int]) -> int | None:
        return choice([ids[0]] * (len(ids) // 2) + ids + [None, 2**40])

    def make_customer(key: int) -> tuple:
        names = [None, "", " d'ORB zin-THAR 2ND ", "éLAN", "ЗОР_два", "a\nb", "Ⓐb"]
        return (
            key,
            choice(names),
            choice(names),
            choice([None, "", " ", "A@x.example", "a@x.example ", f"{key}@x.example"]),
            choice([None, "", "1 Oak", " 1 OAK", f"{key} Elm"]),
            choice([None, "Orb", "orb"]),
            choice([None, "", "qa", "QB", " QA", "007", "ZZ"]),
            make_timestamp(),
            make_timestamp(),
        )

    def make_order(key: int) -> tuple:
        statuses = [
            "placed",
            "Placed",
            "completed",
            "RETURNED",
            "Cancelled",
            "cancelled ",
            "",
        ]
        return (
            key,
            sample_key(customer_ids),
            choice([None, "é", *statuses]),
            make_skewed_timestamp(),
            make_timestamp(),
        )

    def make_cdc_feed(records: list[tuple]) -> list[tuple]:
        changes = [
            (2**33 + n, *record, *make_load_metadata())
            for n, record in enumerate(records)
        ]
        return changes + rng.sample(changes, len(changes) // 5)

    def make_csv_line() -> str | None:
        fields = [
            choice(
                ["1", "900", '"900"', "0901", "9" * 18] * 3
                + ["9" * 19, "", "-4", "+4", "٤"]
            ),
            choice(["", "7", '""'] * 4 + ["guest", " 7"]),
            choice(["", "Search", '"a,b"'] * 4 + ['a"b', '"a"b']),
            choice(['"/q=""é"""', " /x ", '"a\nb"', '""""', "/" * 5000] * 3 + ['"cut']),
            choice(
                ["", "2026-03-08 02:30:00.250", '"2024-02-29 00:00:00.000"'] * 6
                + [
                    "2026-02-30 00:00:00.000",
                    "2026-08-30 24:00:00.000",
                    "2026-08-30 09:05:07",
                ]
                + ["2026-08-30T09:05:07.250", "2026-08-30 09:05:07.250\n"]
            ),
        ]
        line = ",".join(fields)
        return choice([line] * 12 + [None, "", line + ",", ",".join(fields[:4])])

    customer_ids = [1, -2, 0, 2**62, *range(3, 20)]
    product_ids = [7, -1, 0, *range(8, 20)]
    order_ids = [50, -50, 2**62, *range(51, 110)]
    cents = [None, 0, -1, 1, 1499, 1500, 1501, 4999, 5000, 1_000_000, MAX_INT32]
    pages = [
        None,
        "",
        "?a",
        "/home",
        "/Home",
        "/home?x",
        "/products/07",
        "/products/7x",
    ]
    pages += [
        "/products/7",
        "/products/7/a",
        "/products/-1?b",
        "/products/0",
        "/products/8\n",
    ]
    event_types = [
        None,
        "Checkout",
        "search",
        *["page_view", "add_to_cart", "checkout"] * 2,
    ]
    methods = [None, "", "pix", "PIX", " pix", "gift_card", "pay.later `now`", "free"]
    categories = [None, "soaps", "SOAPS", "wicker"]
    return {
        "raw_customers": [
            (*make_customer(key), *make_load_metadata()) for key in customer_ids
        ],
        "raw_products": [
            (
                key,
                choice([None, "Set"]),
                choice(categories),
                choice(cents),
                make_timestamp(),
                *make_load_metadata(),
            )
            for key in product_ids
        ],
        "raw_orders": [(*make_order(key), *make_load_metadata()) for key in order_ids],
        "raw_order_items": [
            (
                n,
                sample_key(order_ids),
                sample_key(product_ids),
                choice([None, -2, 0, 1, 1, MAX_INT32]),
                choice(cents),
            )
            + make_load_metadata()
            for n in range(260)
        ],
        "raw_payments": [
            (
                n,
                sample_key(order_ids),
                choice(methods),
                choice(cents),
                make_skewed_timestamp(),
                *make_load_metadata(),
            )
            for n in range(150)
        ],
        "raw_events": [
            (
                n,
                sample_key(customer_ids[:6]),
                choice(event_types),
                choice(pages),
                make_skewed_timestamp(),
                *make_load_metadata(),
            )
            for n in range(500)
        ],
        "order_syncs": make_cdc_feed(
            [make_order(sample_key(order_ids) or 49) for _ in range(260)]
        ),
        "customer_syncs": make_cdc_feed(
            [
                (*make_customer(sample_key(customer_ids) or 2), rng.random() < 0.25)
                for _ in range(140)
            ]
        ),
        "event_lines": [
            (n, f"web{n % 3}.csv", make_csv_line(), *make_load_metadata())
            for n in range(200)
        ],
        "country_codes": [
            ("QA", 'Côte "Q", the\r\nfar\rside\n', " North "),
            ("QB", "", None),
            ("007", "1.50", "#\\"),
        ],
        "payment_methods": [
            ("pix", "Scan, pay", Decimal("2.50")),
            ("pay.later `now`", None, Decimal("999.99")),
            ("free", "", None),
            ("PIX", "-", Decimal("-0.05")),
            ("total", "Clashes with the pivot's own column", Decimal("0.00")),
        ],
        "run_results": [
            (
                f"run-{n % 5}",
                choice([None, "dev", "Prod"]),
                choice([None, "build"]),
                make_load_metadata()[0],
                f"step-{n // 5}",
                choice(["success", "pass", "warn", "error", "fail", "skipped", "Pass"]),
                choice([None, SYNCED]),
                choice([None, 0.25, 7.5]),
            )
            for n in range(90)
        ],
    }
