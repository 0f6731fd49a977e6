"""Keep one row per key: the first (or last) by a sort order.

Implemented as a grouped ``min``/``max`` over a struct whose leading fields
are the sort keys and whose remaining fields are the payload.  Compared with a
``row_number`` window this

* combines map-side: every task reduces its rows to one per key before the
  shuffle, so a hot key (for example the one group of all NULL order numbers,
  or a seller with a third of the rows) never sends all its rows to one task;
* is deterministic: rows that tie on the sort keys are ordered by the payload
  itself, so reruns, incremental loads and full refreshes pick the same row.

Struct comparison orders NULL first; a sort key that must put NULL last is
given as ``nulls_last(col)``, which prefixes an ``isNull`` flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(c: Column | str) -> list[Column]:
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def descending(c: Column | str) -> Column:
    """Sort key that orders a numeric or timestamp column from high to low."""
    c = F.col(c) if isinstance(c, str) else c
    return -c


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | list[Column]],
    payload: Sequence[str],
    agg,
    prefixes: Sequence[int] = (),
) -> DataFrame:
    flat: list[Column] = []
    for item in order:
        flat.extend(item if isinstance(item, list) else [item])
    fields = [c.alias(f"__k{i}") for i, c in enumerate(flat)]
    ends = [*prefixes, len(payload)]
    picked = df.groupBy(*keys).agg(*[agg(F.struct(*fields, *payload[:end])).alias(f"__row{end}") for end in ends])
    shortest = [next(end for end in ends if place < end) for place in range(len(payload))]
    return picked.select(
        *keys, *[F.col(f"__row{end}.{name}").alias(name) for end, name in zip(shortest, payload, strict=True)]
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | list[Column]],
    payload: Sequence[str],
    prefixes: Sequence[int] = (),
) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts first by ``order``.

    NULL keys form one group, as in SQL ``GROUP BY``.

    Spark reads the whole payload even if a later step uses one column of it.  With
    ``prefixes`` (ascending lengths) the first columns of the payload are also picked on
    their own, and Spark drops the picks that nobody uses, columns and all.  Every pick is
    of the same row: the start of the smallest row is the smallest start.
    """
    return _pick(df, keys, order, payload, F.min, prefixes)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | list[Column]],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts last by ``order``."""
    return _pick(df, keys, order, payload, F.max)
