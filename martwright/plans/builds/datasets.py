"""Dependencies and materialization of the fifteen warehouse datasets."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.keys import ColumnNames, names
from martwright.operators.relational import get_distinct_values
from martwright.plans.calendar import FIRST_DATE
from martwright.plans.declarations import LOOKUPS, PAYMENT_METHODS
from martwright.plans.marts.customers import CUSTOMER_CONTRACT, customer_dimension
from martwright.plans.marts.events import event_batches, event_facts
from martwright.plans.marts.orders import order_facts, order_item_facts, order_totals
from martwright.plans.marts.payments import payment_pivot
from martwright.plans.marts.products import product_dimension
from martwright.plans.marts.revenue import DAILY_REVENUE
from martwright.plans.shop import Shop
from martwright.plans.staging.datasets import STAGING, staging_view
from martwright.plans.warehouse import Warehouse

# Each layer maps datasets to their parents. Datasets depend only on earlier layers, so those in
# the same layer are built concurrently.
LAYERS = [
    {name: () for name in (*LOOKUPS, *STAGING)},
    {
        "order_payments": ("stg_payments", "payment_methods"),
        "dim_products": ("stg_products",),
        "fct_events": ("stg_events",),
        "fct_order_items": ("stg_order_items", "stg_orders", "stg_products"),
    },
    {
        "fct_orders": (
            "stg_order_items",
            "stg_orders",
            "stg_products",
            "order_payments",
        ),
        "dim_customers": (
            "stg_customers",
            "country_codes",
            "stg_orders",
            "order_payments",
        ),
    },
    {"agg_daily_revenue": ("fct_orders",)},
]
PARENTS = {name: parents for layer in LAYERS for name, parents in layer.items()}


def with_ancestors(datasets: ColumnNames | None) -> set[str]:
    """Return the datasets and all their upstream dependencies, or every dataset if none is given."""
    required = _validate_dataset_names(names(datasets) if datasets else PARENTS)
    for name in reversed(PARENTS):
        if name in required:
            required.update(PARENTS[name])
    return required


def with_descendants(datasets: Collection[str]) -> set[str]:
    """Return the datasets and all their downstream dependents."""
    affected = _validate_dataset_names(datasets)
    for name, parents in PARENTS.items():
        if affected.intersection(parents):
            affected.add(name)
    return affected


@dataclass(frozen=True)
class Builder:
    """Builds individual datasets from their stored parents.

    begin           Start date of the event fact table, which runs through ``today``.
    store_staging   Also materialize the staging datasets, which are always exposed as views.
                    Downstream datasets then read exactly the rows that were checked, even on a
                    retry.
    lookup_methods  Pivot payments on the methods in the lookup table, falling back to the five
                    standard methods if it is empty.
    """

    shop: Shop
    warehouse: Warehouse
    today: date
    begin: date = FIRST_DATE
    store_staging: bool = False
    lookup_methods: bool = False

    def is_view(self, name: str) -> bool:
        return name in STAGING and not self.store_staging

    def read(self, name: str) -> DataFrame:
        """Read a dataset that has already been built."""
        return (
            self.shop.staged(name)
            if self.is_view(name)
            else self.warehouse.table(name).read()
        )

    def define(self, name: str, read_parent: Callable[[str], DataFrame]) -> DataFrame:
        """Return the DataFrame that defines a dataset, loading its inputs with ``read_parent``."""
        parents = [read_parent(parent) for parent in PARENTS[name]]
        match name:
            case _ if name in LOOKUPS:
                return self.shop.raw(name)
            case _ if name in STAGING:
                return self.shop.staged(name)
            case "order_payments":
                payments, lookup = parents
                methods = PAYMENT_METHODS
                if self.lookup_methods:
                    methods = get_distinct_values(
                        lookup, "payment_method", default=methods
                    )
                return payment_pivot(payments, methods)
            case "dim_products":
                return product_dimension(*parents)
            case "fct_events":
                return event_facts(*parents, self.begin, self.today)
            case "fct_order_items":
                return order_item_facts(*parents)
            case "fct_orders":
                items, orders, products, payments = parents
                return order_facts(orders, order_totals(items, products), payments)
            case "dim_customers":
                return customer_dimension(*parents)
            case _:
                return DAILY_REVENUE.of(*parents)

    def build(self, name: str) -> None:
        """Fully rebuild one dataset. Its parents must already be built."""
        table = self.warehouse.table(name)
        if name in STAGING:
            staging_view(self.shop.spark, self.shop.source, name)
        if name == "fct_events":
            batches = event_batches(self.warehouse)
            batches.run(
                self.read("stg_events"), self.begin, self.today, full_refresh=True
            )
        elif name == "agg_daily_revenue":
            DAILY_REVENUE.refresh(table, self.read("fct_orders"))
        elif name == "dim_customers":
            CUSTOMER_CONTRACT.publish(table, self.define(name, self.read))
        elif not self.is_view(name):
            table.replace(self.define(name, self.read))


def _validate_dataset_names(datasets: Collection[str]) -> set[str]:
    if unknown := sorted(set(datasets) - set(PARENTS)):
        raise ValueError(f"unknown datasets: {', '.join(unknown)}")
    return set(datasets)
