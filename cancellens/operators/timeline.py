"""Look back or ahead along the time line of a group, however busy the group is.

A window over a whole group sorts it inside one task, and a join of a group with itself
pairs every event with every other.  Here each group is cut into hours: windows run inside
one hour of one group, and a second, small table of one row per group and hour carries what
lies in the other hours.  That table is bounded by the calendar, not by the number of events.

* ``totals_before``  sums over the events strictly before a moment;
* ``next_event``     the first event after a moment.

Both answer *questions*: rows with the group columns and a time.  Questions and events must
have non-NULL groups and times; they are read twice, so pass stored or checkpointed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(time: Column | str) -> Column:
    """Hours since 1970 of a timestamp without zone, whatever the session's zone is."""
    return F.unix_date(F.to_date(time)).cast("bigint") * 24 + F.hour(time)


def _together(questions: DataFrame, events: DataFrame, time: str) -> DataFrame:
    rows = questions.withColumn("_event", F.lit(0)).unionByName(events.withColumn("_event", F.lit(1)), allowMissingColumns=True)
    return rows.withColumn("_hour", hour_number(time))


def _beside_hours(rows: DataFrame, hours: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each question with the row of its group and hour in ``hours``."""
    keys = [*group, "_hour"]
    hours = hours.select(*[F.col(k).alias(f"_h{k}") for k in keys], *[c for c in hours.columns if c not in keys])
    same = [F.col(k) == F.col(f"_h{k}") for k in keys]
    return rows.where("_event = 0").join(hours, same).drop(*[f"_h{k}" for k in keys])


def totals_before(
    questions: DataFrame, events: DataFrame, group: Sequence[str], time: str, values: Sequence[str]
) -> DataFrame:
    """``questions`` with the sums of ``values`` over their group's events strictly before ``time``.

    Events at the very moment of a question do not count for it.  No event gives 0.
    """
    rows = _together(questions, events.select(*group, time, *values), time)
    # At equal times questions sort first, so they see earlier events only.
    inside = Window.partitionBy(*group, "_hour").orderBy(time, "_event").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*group, "_hour").agg(*[F.sum(v).alias(f"_t{v}") for v in values])
    hours = hours.select(*group, "_hour", *[F.sum(f"_t{v}").over(earlier).alias(f"_t{v}") for v in values])
    found = _beside_hours(rows.withColumns({v: F.sum(v).over(inside) for v in values}), hours, group)
    totals = [(F.coalesce(F.col(v), F.lit(0)) + F.coalesce(F.col(f"_t{v}"), F.lit(0))).alias(v) for v in values]
    return found.select(*questions.columns, *totals)


def next_event(
    questions: DataFrame,
    events: DataFrame,
    group: Sequence[str],
    time: str,
    tie: str,
    payload: Sequence[str],
    name: str = "next",
) -> DataFrame:
    """``questions`` with the first event of their group after (``time``, ``tie``), as struct ``name``.

    Events are ordered by ``time``, then by ``tie``; one at exactly the question's place does
    not count.  The struct holds ``time``, ``tie`` and ``payload``; it is NULL when no event follows.
    """
    event = F.struct(time, tie, *payload)
    events = events.select(*group, time, tie, event.alias(name))
    rows = _together(questions, events, time)
    # Latest first, so that what was already seen lies ahead in time; the nearest is the last seen.
    inside = (
        Window.partitionBy(*group, "_hour")
        .orderBy(F.desc(time), F.desc(tie), "_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    later = Window.partitionBy(*group).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*group, "_hour").agg(F.min(name).alias("_later"))
    hours = hours.withColumn("_later", F.last("_later", ignorenulls=True).over(later))
    found = _beside_hours(rows.withColumn(name, F.last(name, ignorenulls=True).over(inside)), hours, group)
    return found.select(*questions.columns, F.coalesce(name, "_later").alias(name))
