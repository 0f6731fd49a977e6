"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cancellens.schemas import MONEY

__all__ = [
    "ACCEPTED_CHANNEL_TYPES",
    "ACCEPTED_PAYMENT_METHODS",
    "counter_label",
    "eligible_source",
    "hours_between",
    "money_or_zero",
    "month_start",
    "normalize_code",
    "reason_key",
    "snapshot_ordinal",
]

# Channel types the report accepts (other values are a warning).
ACCEPTED_CHANNEL_TYPES = ["Amazon", "eBay", "PluginStore", "VirtualPartsCounter", "Walmart", "Webstore", "Wholesale"]
# Payment methods the report accepts.
ACCEPTED_PAYMENT_METHODS = ["Card", "Offline Payments", "Wallet"]


def snapshot_ordinal(p0: str = "partition_0", p1: str = "partition_1", p2: str = "partition_2") -> Column:
    """Order of a snapshot: its three delivery-folder parts joined as text, as an integer.

    Unpadded parts keep their literal digits (``2026``, ``6``, ``11`` gives
    2026611).  A part that is not a number fails the cast under ANSI mode.
    """
    return F.concat(F.col(p0), F.col(p1), F.col(p2)).cast("bigint")


def eligible_source(initial: str = "order_initial_source", final: str = "order_final_source") -> Column:
    """True when the initial or the final source is known and is not the ERP.

    Three-valued: a NULL result (both unknown, or one unknown and the other
    ERP) is not true, so a filter on it drops the row.
    """
    return (F.col(initial) != F.lit("ERP")) | (F.col(final) != F.lit("ERP"))


def money_or_zero(c: Column | str) -> Column:
    """The money value, or 0.00 when it is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(MONEY))


def counter_label(cid: Column, name: Column) -> Column:
    """``VPC <cid> <name>``; NULL when either part is NULL (``concat`` semantics)."""
    return F.concat(F.lit("VPC "), cid.cast("string"), F.lit(" "), name)


def reason_key(c: Column | str) -> Column:
    """Cancel reason folded for grouping.

    White space is trimmed at both ends, inner runs of white space (any Unicode
    space) become one space, letters are lower-cased; an empty result is NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    squeezed = F.regexp_replace(c, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(squeezed, r"^ | $", "")
    return F.when(trimmed != "", F.lower(trimmed))


def normalize_code(c: Column | str) -> Column:
    """Country or currency code compared without case or surrounding spaces; empty is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    folded = F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(folded != "", folded)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double (seconds / 3600)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(c), "month")
