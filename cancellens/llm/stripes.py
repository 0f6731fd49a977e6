"""Questions to all rows of a table that is dealt into stripes of rows.

A task holds one stripe at a time, and the questions pass through it batch by batch, so
neither side has to fit into memory.  Each stripe answers every question from its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stripe_count(frame: DataFrame, rows: int, stripe_rows: int) -> int:
    """Stripes for a table of ``rows`` rows; small tables are still dealt to all cores."""
    return max(-(-rows // stripe_rows), min(frame.sparkSession.sparkContext.defaultParallelism, rows // 1000), 1)


def facing(rows: DataFrame, questions: DataFrame, stripes: int, *order) -> DataFrame:
    """``rows``, which have their ``stripe``, each stripe followed by all ``questions``."""
    sent = questions.withColumns({"stripe": F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))), "asks": F.lit(1)})
    both = rows.withColumn("asks", F.lit(0)).unionByName(sent, allowMissingColumns=True)
    return both.repartition(stripes, "stripe").sortWithinPartitions("stripe", "asks", *order)


def answers(
    batches: Iterator[pa.RecordBatch], build: Callable[[list[pa.RecordBatch]], object],
    answer: Callable[[object, pa.RecordBatch], pa.RecordBatch], together: int,
) -> Iterator[pa.RecordBatch]:
    """``answer(stripe, questions)`` for each stripe that ``build`` makes of its rows, ``together`` questions at a time.

    ``batches`` are those of ``facing``.  A stripe without rows answers nothing.
    """
    number, rows, stripe = None, [], None
    for batch in batches:
        marks = np.stack([batch["stripe"].to_numpy(), batch["asks"].to_numpy()], axis=1)
        cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1), len(marks)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if begin == end:
                continue
            if marks[begin, 0] != number:
                number, rows, stripe = marks[begin, 0], [], None
            part = batch.slice(begin, end - begin)
            if not marks[begin, 1]:
                rows.append(part)
                continue
            if rows:
                stripe, rows = build(rows), []
            for at in range(0, len(part) if stripe else 0, together):
                yield answer(stripe, part.slice(at, together))
