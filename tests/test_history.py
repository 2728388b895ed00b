from __future__ import annotations

import random

import pytest

from martwright.operators.history import (
    BY_CLOSING_MONTH,
    FAR_FUTURE,
    as_of,
    current,
    join_as_of,
)
from martwright.operators.snapshots import Snapshot, SnapshotRejected
from tests.comparing import sort_rows, rows
from tests.shops import at
from tests.stopping import stop_before_publishing

SOURCE_SCHEMA = "id int, city string, changed timestamp_ntz"
VERSION_COLUMNS = ("id", "valid_from", "valid_to", "city")
TIMESTAMP_SNAPSHOT = Snapshot("id", updated_at="changed")
CITY_SNAPSHOT = Snapshot("id", compare=["city"])


@pytest.fixture
def table(new_table):
    return new_table(BY_CLOSING_MONTH)


def test_creates_version_only_when_updated_at_advances(frame):
    old_df = frame(
        SOURCE_SCHEMA, (1, "Orb", at(1)), (2, "Orb", at(1)), (3, "Orb", None)
    )
    new_df = frame(
        SOURCE_SCHEMA, (1, "Vel", at(1)), (2, "Orb", at(3)), (3, "Vel", at(3))
    )
    history = TIMESTAMP_SNAPSHOT.next_history(
        TIMESTAMP_SNAPSHOT.next_history(None, old_df, at(2)), new_df, at(4)
    )
    assert rows(history, *VERSION_COLUMNS) == [
        (1, at(1), None, "Orb"),
        (2, at(1), at(3), "Orb"),
        (2, at(3), None, "Orb"),
        (3, None, None, "Orb"),
    ]
    assert rows(as_of(history, at(3)), "id", "valid_from") == [(1, at(1)), (2, at(3))]


def test_snapshot_is_idempotent_and_does_not_rewrite_closed_versions(frame, table):
    CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, None)), at(1))
    CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, "Orb")), at(2))
    rows_before = rows(table.read())
    closed_files = table.read([at(1).date()]).inputFiles()
    CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, "Orb", at(9))), at(2))
    assert rows(table.read()) == rows_before
    assert len(closed_files) == 1 and closed_files[0] in table.read().inputFiles()
    assert rows(table.read(), *VERSION_COLUMNS) == [
        (1, at(1), at(2), None),
        (1, at(2), None, "Orb"),
    ]


@pytest.mark.parametrize(
    ("source", "day", "fault"),
    [
        ([(None, "Orb")], 3, "null keys"),
        ([(1, "Orb"), (1, "Orb")], 3, "repeated keys"),
        ([(1, "Orb"), (1, "Vel")], 3, "repeated keys"),
        ([(1, "Vel")], 2, "at or before their start"),
        ([(1, "Orb"), (2, "Vel")], 1, "cannot follow"),
    ],
)
def test_rejects_snapshot_that_would_corrupt_history(frame, table, source, day, fault):
    CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, "Orb")), at(2))
    with pytest.raises(SnapshotRejected, match=fault):
        CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, *source), at(day))
    assert rows(table.read(), *VERSION_COLUMNS) == [(1, at(2), None, "Orb")]


def test_interrupted_snapshot_leaves_history_unchanged(frame, table):
    CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, "Orb")), at(1))
    with stop_before_publishing("table"):
        CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, "Vel")), at(2))
    assert rows(table.read(), *VERSION_COLUMNS) == [(1, at(1), None, "Orb")]


@pytest.mark.parametrize(
    ("policy", "between"), [("invalidate", []), ("new_record", [(3, 4)])]
)
def test_reinsert_after_hard_delete_creates_no_overlapping_versions(
    frame, table, policy, between
):
    snapshot = Snapshot(
        "id", updated_at="changed", hard_deletes=policy, far_future=True
    )
    account = frame(SOURCE_SCHEMA, (1, "Orb", at(1)))
    for day, source in enumerate([account, frame(SOURCE_SCHEMA), account], start=2):
        snapshot.capture(table, source, at(day))
    intervals = [(at(start), at(end)) for start, end in [(1, 3), *between]] + [
        (at(4), FAR_FUTURE)
    ]
    assert rows(table.read(), "valid_from", "valid_to") == intervals
    assert rows(current(table.read()), "valid_from") == [(at(4),)]
    assert table.read().select("scd_id").distinct().count() == len(intervals)


def test_history_schema_evolves_with_new_source_columns(frame, table):
    snapshot = Snapshot("id", compare="all")
    snapshot.capture(table, frame("id int", (1,), (2,)), at(1))
    snapshot.capture(table, frame("id int, city string", (1, "Orb"), (2, None)), at(2))
    assert rows(current(table.read()), *VERSION_COLUMNS) == [
        (1, at(2), None, "Orb"),
        (2, at(1), None, None),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_point_in_time_join_matches_brute_force(frame, how):
    rng, versions = random.Random(3), []
    for key, count, last_valid_to in [
        (1, 150, None),
        (2, 2, FAR_FUTURE),
        (3, 5, at(250)),
    ]:
        starts = [at(day) for day in sorted(rng.sample(range(5, 200), count))]
        intervals = zip(starts, [*starts[1:], last_valid_to], strict=True)
        versions += [
            (key, *interval)
            for interval in intervals
            if count < 5 or rng.random() < 0.8
        ]
    times = [None, *[at(100)] * 100, *map(at, range(300))]
    facts = [
        (i, rng.choice([1, 1, 2, 2, 3, 4, None]), rng.choice(times))
        for i in range(2000)
    ]

    expected = []
    for fact in facts:
        _, key, time = fact
        candidates = [version[1:] for version in versions if version[0] == key and time]
        matches = [
            (start, end)
            for start, end in candidates
            if start <= time < (end or FAR_FUTURE)
        ]
        expected += [
            fact + interval for interval in matches or [(None, None)] * (how == "left")
        ]
    joined_df = join_as_of(
        frame("n int, id int, time timestamp_ntz", *facts),
        frame(
            "id int, valid_from timestamp_ntz, valid_to timestamp_ntz",
            *versions,
            (None, at(1)),
        ),
        "id",
        "time",
        how,
    )
    assert rows(joined_df) == sort_rows(expected)


def test_snapshot_skips_unchanged_rows_and_appends_new_keys(frame, table):
    CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, "Orb")), at(1))
    initial_folders = table.folders
    CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, "Orb")), at(2))
    assert table.folders == initial_folders and not table.unused_folders()
    CITY_SNAPSHOT.capture(table, frame(SOURCE_SCHEMA, (1, "Orb"), (2, "Vel")), at(3))
    assert [rows(df, "id") for df in table.changes_since(initial_folders)] == [
        [],
        [(2,)],
    ]
    with pytest.raises(SnapshotRejected, match="repeated keys"):
        CITY_SNAPSHOT.capture(
            table, frame(SOURCE_SCHEMA, (1, "Orb"), (1, "Orb")), at(4)
        )
