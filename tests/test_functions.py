from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.functions.keys import surrogate_key
from martwright.functions.money import cents_to_dollars, assign_tier
from martwright.functions.text import title_case
from martwright.functions.times import hour_start, period_start, seconds_between


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_title_case_treats_non_alphanumerics_as_word_boundaries(frame):
    inputs = ["o'NEIL mary-JANE 3RD", " éLAN_зОР ", "", None]
    expected = ["O'Neil Mary-Jane 3rd", " Élan_Зор ", "", None]
    assert values(frame("name string", *zip(inputs)), title_case("name")) == expected
    assert values(frame("name string", *zip(expected)), title_case("name")) == expected


def test_cents_to_dollars_is_exact_and_rounds_half_away_from_zero(frame):
    cents = frame("cents int", (1234,), (1250,), (-1250,), (None,))
    assert values(cents, cents_to_dollars("cents"))[0] == Decimal("12.34")
    assert values(cents, cents_to_dollars("cents", scale=0)) == [12, 13, -13, None]


def test_tier_lower_bound_is_inclusive(frame):
    prices = frame("cents int", (1499,), (1500,), (4999,), (5000,), (None,))
    tiers = values(prices, assign_tier("cents", {"mid": 1500, "top": 5000}, "low"))
    assert tiers == ["low", "mid", "mid", "top", "low"]


def test_surrogate_keys_do_not_collide_on_nulls_or_separators(frame):
    keys = [
        ("1", None),
        (None, "1"),
        ("1", "null"),
        ("1", ""),
        ("a|1:b", ""),
        ("a", "b|0:"),
    ]
    hashes = values(
        frame("a string, b string", *keys, keys[0]), surrogate_key("a", "b")
    )
    assert (
        len(set(hashes)) == len(keys) and hashes[0] == hashes[-1] and None not in hashes
    )


def test_ntz_timestamps_are_not_shifted_in_dst_gap(frame):
    gap_time = datetime(2026, 3, 8, 2, 30)
    df = frame(
        "a timestamp_ntz, b timestamp_ntz", (gap_time, datetime(2026, 3, 8, 4, 0, 0, 9))
    )
    assert values(df, hour_start("a")) == [datetime(2026, 3, 8, 2)]
    assert values(df, seconds_between("a", "b")) == [5400]
    assert values(df, period_start("a", "week")) == [date(2026, 3, 2)]


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        period_start("a", "fortnight")
