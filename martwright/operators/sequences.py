"""Sessionization and funnel analysis for keyed event data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize

# An aggregate that can merge its own partial results (sum, min, max), and its per-event input.
Measure = tuple[Callable[[Column | str], Column], Column]


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Group each key's events into sessions, splitting on inactivity longer than ``gap``.

    Returns one row per session with the key, ``session_start``, ``session_end`` and the measures.
    ``gap`` is truncated to whole seconds. Events with a null key or timestamp are ignored.

    Events in the same ``gap``-sized time bucket always share a session, so they are
    pre-aggregated. The window then processes one row per bucket, however many events a key has.
    """
    gap_seconds = int(gap.total_seconds())
    if gap_seconds < 1:
        raise ValueError("the gap must be at least one second")
    ts = F.col(time_col)
    measures = {"session_start": (F.min, ts), "session_end": (F.max, ts), **measures}
    time_bucket = F.floor(
        (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)) / gap_seconds
    )
    pre_aggregated = (
        events.filter(F.isnotnull(key) & ts.isNotNull())
        .groupBy(key, F.to_date(ts), time_bucket)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
    )
    window = Window.partitionBy(key).orderBy("session_start")
    idle_time = F.col("session_start") - F.lag("session_end").over(window)
    return (
        pre_aggregated.withColumn(
            "_after_pause", idle_time > F.lit(timedelta(seconds=gap_seconds))
        )
        .withColumn("_session", F.count_if("_after_pause").over(window))
        .groupBy(key, "_session")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()))
        .drop("_session")
    )


def daily_funnel(
    events: DataFrame, key: str, time_col: str, steps: Mapping[str, Column]
) -> DataFrame:
    """Count the keys reaching each of three named steps in strict time order, per ``date``.

    A key completes the funnel if a middle step falls between its earliest first step and its
    latest last step. This is checked by joining distinct timestamps on the hour, which spreads
    a hot key across tasks and avoids sorting its events.
    """
    (first_name, is_first), (middle_name, is_middle), (last_name, is_last) = (
        steps.items()
    )
    ts = F.col(time_col)
    valid_events = events.filter(F.isnotnull(key) & ts.isNotNull()).withColumn(
        "date", F.to_date(ts)
    )
    step_times = (
        valid_events.filter(is_first | is_middle | is_last)
        .groupBy(key, "date")
        .agg(
            F.min(F.when(is_first, ts)).alias("entered"),
            F.max(F.when(is_middle, ts)).alias("continued"),
            F.max(F.when(is_last, ts)).alias("finished"),
        )
        .filter(F.isnotnull("entered"))
    )
    step_times = materialize(step_times, "funnel-days")

    hours = F.explode(F.sequence(F.hour("entered"), F.hour("finished")))
    candidates = step_times.filter(
        "continued > entered and finished > entered"
    ).withColumn("hour", hours)
    middle_events = (
        valid_events.filter(is_middle)
        .select(key, "date", F.hour(ts).alias("hour"), time_col)
        .distinct()
    )
    completed = (
        candidates.join(middle_events, [key, "date", "hour"])
        .filter((ts > F.col("entered")) & (ts < F.col("finished")))
        .groupBy("date")
        .agg(F.count_distinct(key).alias(last_name))
    )
    started = step_times.groupBy("date").agg(
        F.count("*").alias(first_name),
        F.count_if(F.col("continued") > F.col("entered")).alias(middle_name),
    )
    return started.join(completed, "date", "left").fillna({last_name: 0})
