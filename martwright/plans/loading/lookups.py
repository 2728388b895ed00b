"""Load manually maintained lookup tables from CSV files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from martwright.operators.suites import failed_checks, run_checks
from martwright.plans.declarations import LOOKUPS
from martwright.plans.quality.rules import LOOKUP_CHECKS
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.lookups import read_lookup_csv

log = logging.getLogger(__name__)


def load_lookups(warehouse: Warehouse, folder: str) -> list[Row]:
    """Overwrite each lookup table with the contents of ``<folder>/<name>.csv``.

    Returns the post-load checks that fail because of missing or duplicate codes.
    """

    def load_lookup(name: str) -> DataFrame:
        column_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(LOOKUPS[name])
        }
        df = read_lookup_csv(warehouse.spark, f"{folder}/{name}.csv", column_types)
        return warehouse.store(name, df)

    lookups = run_concurrently(
        warehouse.spark, (partial(load_lookup, name) for name in LOOKUPS)
    )
    failures = failed_checks(
        run_checks(dict(zip(LOOKUPS, lookups, strict=True)), LOOKUP_CHECKS)
    )
    for check in failures:
        log.error(
            "%s fails %s with %d codes", check.dataset, check.check_name, check.failures
        )
    return failures
