"""Exact ranks within groups without sending a whole group to one task.

A ``row_number()`` window sorts each group inside a single task, so one group
holding a third of the rows is sorted by one core.  ``rank_within_groups``
instead range-partitions the rows by (group, sort keys): Spark samples the
key distribution and cuts even a single hot group into many sorted slices.
Each slice counts its rows per group, a small table of slice counts gives each
slice its offset inside the group, and every row's exact rank is its offset
plus its position inside the slice.

On top of it:

* ``exact_percentiles``   continuous percentiles with linear interpolation;
* ``dense_rank_within``   dense ranks of a value inside groups;
* ``sample_exact``        a uniform random sample of exactly ``k(n)`` rows per group.

NULL group values form groups of their own (null-safe joins throughout).
The sliced rows are read twice (to count slices and to rank rows), and range
partitioning samples its cut points anew each time it is planned, so the
slices are written once with a reliable ``checkpoint`` to the shared folder;
both reads then see the same slices, also after an executor is lost.  Only
the group, sort and payload columns the caller needs are checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cancellens.session import shared_dir


def _exact(x: float) -> Column:
    """A probability as an exact decimal literal (0.01 stays 0.01)."""
    return F.lit(Decimal(repr(x))).cast("decimal(20,10)")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    return _null_safe_join(left, right, keys, how)


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_rank`` (1-based position in the group by ``order``) and ``_group_rows``.

    ``order`` holds sort expressions such as ``F.col("x").asc()``.  Rows equal
    in all sort keys get distinct, consecutive ranks in an arbitrary order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A row id breaks ties, so even a hot group whose sort values are all
    # equal is cut into many slices.
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order) + [F.col("_tie").asc()]
    sliced = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slices = sliced.groupBy("_slice", *group).agg(
        F.count(F.lit(1)).alias("_slice_rows"), F.min("_pos").alias("_slice_first")
    )
    by_group = Window.partitionBy(*group)
    slices = slices.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_slice_rows").over(by_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).withColumn("_group_rows", F.sum("_slice_rows").over(by_group))
    ranked = _null_safe_join(sliced, slices, ["_slice", *group])
    return ranked.withColumn(
        "_rank", (F.col("_offset") + F.col("_pos") - F.col("_slice_first") + 1).cast("bigint")
    ).drop("_slice", "_pos", "_slice_rows", "_slice_first", "_offset", "_tie")


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """Exact continuous percentiles of ``value`` per group.

    For probability p over n sorted values the result is the value at position
    1 + (n - 1) p, interpolated linearly between its two neighbouring ranks.
    NULL values are ignored.  Returns ``group`` columns and one column per
    entry of ``probs``.
    """
    ranked = rank_within_groups(df.where(F.col(value).isNotNull()).select(*group, value), group, [F.col(value).asc()])
    aggs = []
    wanted = None
    for name, p in probs.items():
        # Exact decimal arithmetic, so that an integral position is not off by
        # a rounding error.
        pos = F.lit(1) + (F.col("_group_rows") - 1).cast("decimal(20,0)") * _exact(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        hit = (F.col("_rank") == lo) | (F.col("_rank") == hi)
        wanted = hit if wanted is None else wanted | hit
        ranked = ranked.withColumn(f"_{name}_pos", pos)
        aggs += [
            F.max(F.when(F.col("_rank") == lo, F.col(value))).alias(f"_{name}_lo"),
            F.max(F.when(F.col("_rank") == hi, F.col(value))).alias(f"_{name}_hi"),
            F.max(F.col(f"_{name}_pos")).alias(f"_{name}_pos"),
        ]
    picked = ranked.where(wanted).groupBy(*group).agg(*aggs)
    out = [F.col(g) for g in group]
    for name in probs:
        lo_v, hi_v, pos = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_pos")
        frac = (pos - F.floor(pos)).cast("double")
        out.append((lo_v.cast("double") + frac * (hi_v.cast("double") - lo_v.cast("double"))).alias(name))
    return picked.select(*out)


def dense_rank_within(df: DataFrame, group: Sequence[str], value: str, descending: bool = True, name: str = "dense_rank") -> DataFrame:
    """Add the dense rank of ``value`` inside each group (equal values share a rank)."""
    distinct_values = df.select(*group, value).distinct()
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    ranks = rank_within_groups(distinct_values, group, [order]).select(
        *group, value, F.col("_rank").cast("int").alias(name)
    )
    return _null_safe_join(df, ranks, [*group, value])


def sample_exact(df: DataFrame, group: Sequence[str], key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ceil(fraction * n) rows drawn uniformly per group of n rows.

    Every row gets a pseudo-random 64-bit draw from (seed, group, key); a
    group keeps the rows with the smallest draws (the key breaks ties), found
    by exact rank.  Adds ``_group_rows``.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(g) for g in group], F.col(key))
    ranked = rank_within_groups(df.withColumn("_draw", draw), group, [F.col("_draw").asc(), F.col(key).asc()])
    keep = F.col("_rank") <= F.ceil(F.col("_group_rows").cast("decimal(20,0)") * _exact(fraction))
    return ranked.where(keep).drop("_draw", "_rank")
