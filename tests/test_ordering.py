"""Compare range-sliced windows with native Spark windows when one key has a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.ordering import (
    RangeSlices,
    with_next,
    with_ntile,
    with_row_number,
    with_previous,
)
from tests.comparing import rows


@pytest.fixture(scope="module")
def events(spark):
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', nullif(concat('k\"é', id % 41), 'k\"é7')) as key",
        "if(id % 50 = 1, null, timestamp_ntz '2026-03-08 02:30:00'"
        " + interval 1 microsecond * if(id % 3 = 0, 0, hash(id) % 9)) as time",
    )


@pytest.mark.parametrize(
    ("sliced", "plain"), [(with_previous, F.lag), (with_next, F.lead)]
)
def test_lag_and_lead_match_native_window(events, sliced, plain):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = events.withColumn("other", plain("id").over(window))
    assert rows(sliced(events, "key", ["time", "id"], {"other": "id"})) == rows(
        expected
    )


def test_slice_boundaries_preserve_precision_of_extreme_values(spark):
    extremes_df = spark.range(-300, 300).selectExpr(
        "id",
        "timestamp_micros(id * 3000000000000001) as zoned",
        "timestamp_ntz '0001-01-01 00:00:00.000001' + make_ym_interval(int(id * 90)) as local",
        "cast(id as decimal(38,2)) * 1000000000000000000000000.01 as amount",
    )
    lagged_df = with_previous(
        extremes_df, [], ["zoned", "local", "amount"], {"before": "id"}
    )
    assert lagged_df.filter("before = id - 1").count() == 599


@pytest.mark.parametrize("key", [[], ["key"]])
def test_hot_key_with_tied_timestamps_is_split_across_slices(events, key):
    order_by = ["key", "time", "id"]
    sliced_df = RangeSlices(events, order_by, len(key)).assign(
        events, order_by, "slice"
    )
    assert max(rows(sliced_df.groupBy(*key, "slice").count(), "count")) < (3000 / 10,)


def test_low_frequency_keys_are_not_split(events):
    assert len(RangeSlices(events, ["id", "time"], key_parts=1)) == 1


def test_row_number_matches_global_window(events):
    order_by = ["key", -F.col("id")]
    expected = events.withColumn("n", F.row_number().over(Window.orderBy(*order_by)))
    assert rows(with_row_number(events, order_by, "n")) == rows(expected)


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 4), (3, 4), (10, 4), (1001, 7), (5, 1)]
)
def test_ntile_matches_global_window(spark, count, tiles):
    tied_df = spark.range(count).selectExpr("id", "id % 2 as value")
    expected = tied_df.withColumn(
        "tile", F.ntile(tiles).over(Window.orderBy("value", "id"))
    )
    assert rows(with_ntile(tied_df, tiles, ["value", "id"], "tile")) == rows(expected)
