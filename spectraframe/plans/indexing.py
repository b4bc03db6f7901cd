"""Row positions within a group, computed without sending a group to one task.

A run can hold a large share of all scans, so a window partitioned by run would
sort that run inside a single task.  :func:`index_within` instead range-sorts the
whole table into partitions sized from the optimizer's byte estimate (the
sampler splits a large run across many partitions), numbers the
rows of each partition in sort order, and adds to each row the number of rows of
its group that sit in earlier partitions.  Only a table of one row per
(group, partition) is aggregated and windowed.

Where counts of the rows by steps of their sort keys are enough, :func:`index_by_time`
and :func:`index_by_steps` need neither the range sort nor a stored copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from .joins import DEFAULT_BROADCAST_ROWS, join_side, sized_side
from .sizing import range_partitions
from .workspace import materialize, materialize_table

_PART = "__part"
_POS = "__pos"


def _ordered(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def index_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str = "idx",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    weight: str | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``group``, by ``order``.

    Every key sorts ascending with nulls first.  Rows equal on every key get
    distinct, adjacent positions in no fixed order.  With an empty ``group`` the
    position is global.  With ``weight`` the result is instead the sum of that
    column over the group's earlier rows (a running total that excludes the row).

    The whole table is sorted by range, so a large group spreads over many
    partitions, and each partition's offset within the group is added.
    """
    group = list(group)
    keys = [_ordered(c) for c in group] + [_ordered(c) for c in order]
    tagged = (
        df.repartitionByRange(range_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # Fix each row's partition and position once; both uses below read the same
    # rows, and the count pass reads only the key and position columns.
    tagged = materialize_table(tagged, "row-index")

    amount = F.lit(1) if weight is None else F.coalesce(F.col(weight), F.lit(0))
    stats = tagged.groupBy(*group, _PART).agg(
        F.sum(amount).alias("__n"), F.min(_POS).alias("__first")
    )
    by_part = Window.partitionBy(*(group or [F.lit(0)])).orderBy(_PART)
    offsets = stats.select(
        *group,
        _PART,
        "__first",
        F.coalesce(
            F.sum("__n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__start"),
    )
    out = join_side(tagged, offsets, [*group, _PART], max_rows=max_broadcast_rows)
    if weight is None:
        position = (F.col("__start") + F.col(_POS) - F.col("__first")).cast("int")
    else:
        # Running total inside each (group, partition): a slice of one sorted partition.
        local = Window.partitionBy(*group, _PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
        position = F.col("__start") + F.coalesce(F.sum(amount).over(local), F.lit(0))
    return out.withColumn(name, position).drop(_PART, _POS, "__first", "__start")


def rank_small_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "idx",
    maxima: dict[str, str] | None = None,
) -> DataFrame:
    """0-based position of each row in its group, for rows that ``group`` and ``order`` identify.

    Used where a group's number of rows is bounded by the domain, such as the
    whole-number mass bins of one run, while the rows themselves can be large.  Only
    the keys pass through the window; their positions are then joined to the rows.
    ``maxima`` adds columns with the group's largest value of another column.
    """
    maxima = maxima or {}
    keys = df.select(*group, *order, *maxima.values())
    whole = Window.partitionBy(*group)
    ranks = keys.select(
        *group,
        *order,
        (F.row_number().over(whole.orderBy(*[_ordered(c) for c in order])) - 1).cast("int").alias(name),
        *[F.max(column).over(whole).alias(new) for new, column in maxima.items()],
    )
    return join_side(df, ranks, [*group, *order])


# Width, in ms, of the time buckets that carry a run's row counts.
TIME_BUCKET_MS = 10_000


def ordinal(column: Column) -> Column:
    """A whole number that never falls as ``column`` rises in sort order (null first, NaN last)."""
    return F.coalesce(F.floor(F.nanvl(column.cast("double"), F.lit(float("inf")))), F.lit(-(2**63)))


def time_bucket(group: Sequence[str], time: Column, then: Column) -> Column:
    """A row's bucket: its group, its ``time``, and ``then`` as well where the time is missing.

    The bucket is one struct, which is never null and equals itself even where a group
    key is null.  So a plain join on it and a window over it share one shuffle.
    """
    spread = F.when(time.isNull(), ordinal(then)).otherwise(F.lit(0).cast("long"))
    return F.struct(*group, ordinal(time).alias("time"), spread.alias("then"))


def join_buckets(df: DataFrame, side: DataFrame, how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a table of one row per ``__bucket`` to the rows of those buckets."""
    side = sized_side(side.withColumnRenamed("__bucket", "__side"), max_rows)
    return df.join(side, F.col("__bucket") == F.col("__side"), how).drop("__side")


def index_by_time(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str = "idx",
    time_col: str = "rt_ms",
    bucket_ms: int = TIME_BUCKET_MS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    group_max: tuple[str, Column] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    then: Column | None = None,
    wanted: DataFrame | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Like :func:`index_within` when the first ``order`` key is the time column.

    Rows are counted per (group, time bucket); a row's position is the count
    of its group's rows in earlier buckets plus its rank inside its own bucket.
    Buckets follow the sort order, so the result is exact, and the window only ever
    holds one bucket of one group.  Rows without a time come first and are spread by
    the second order key, or by ``then``, a number that sorts like it.  Nothing is
    materialized apart from the small count table.

    ``group_max=(column, expression)`` also attaches the group-wide maximum of
    ``expression``, taken in the same count aggregate; ``prepare`` then maps
    the rows (for example to scale by that maximum) before they are ordered.
    ``wanted`` (group columns, ``lo``, ``hi``) keeps only the buckets that hold positions
    from ``lo`` to ``hi - 1`` of their group.
    ``task_rows`` deals the buckets out to tasks of about so many rows, however many rows
    there are; the group columns must not be floating-point numbers then.
    """
    group = list(group)
    first = order[0]
    if (first if isinstance(first, str) else None) != time_col:
        raise ValueError(f"the first order key must be {time_col}")
    if then is None:
        second = order[1] if len(order) > 1 else None
        numeric = isinstance(second, str) and isinstance(df.schema[second].dataType, NumericType)
        then = F.col(second) if numeric else F.lit(0)
    keyed = df.withColumn("__bucket", time_bucket(group, F.col(time_col) / F.lit(bucket_ms), then))
    aggs = [F.count(F.lit(1)).alias("__n")]
    if group_max is not None:
        aggs.append(F.max(group_max[1]).alias("__bucket_max"))
    counts = keyed.groupBy("__bucket").agg(*aggs)
    if task_rows is not None:
        counts = materialize(counts)
        rows = counts.agg(F.sum("__n")).first()[0] or 0
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows))
        keyed = keyed.repartition(tasks, "__bucket")
    whole = Window.partitionBy(*[F.col("__bucket")[key] for key in group])
    before = whole.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")]
    if group_max is not None:
        carried.append(F.max("__bucket_max").over(whole).alias(group_max[0]))
    offsets = counts.select("__bucket", "__n", *carried)
    if wanted is not None:
        keys = offsets.select("*", *[F.col("__bucket")[key].alias(key) for key in group])
        near = join_side(keys, wanted, group, max_rows=max_broadcast_rows)
        offsets = near.where("__start < hi and __start + __n > lo").select(offsets.columns)
    joined = join_buckets(keyed, offsets.drop("__n"), max_rows=max_broadcast_rows)
    if prepare is not None:
        joined = prepare(joined)
    within = Window.partitionBy("__bucket").orderBy(*[_ordered(c) for c in order])
    position = (F.col("__start") + F.row_number().over(within) - F.lit(1)).cast("int")
    out = joined.withColumn(name, position).drop("__bucket", "__start")
    return out.drop(group_max[0]) if group_max is not None else out


# Rows that one bucket of :func:`index_by_steps` should hold at most.
BUCKET_ROWS = 1_000_000


def exactly(column: str) -> Column:
    """A step that holds one value of ``column``: never null, and sorted with nulls first."""
    return F.struct(F.col(column).isNotNull(), F.coalesce(F.col(column), F.lit(0)))


def index_by_steps(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Column],
    name: str = "idx",
    bucket_rows: int = BUCKET_ROWS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Like :func:`index_within`, in one shuffle of the rows and without storing them.

    Rows are counted in buckets of their group and the first of the ``steps``; buckets of
    more than ``bucket_rows`` rows are split by the next step, and so on.  A row's position
    is the count of its group's rows in earlier buckets plus its rank in its own.

    Steps are never null and rise with ``order``: each may only tell rows apart that agree on
    all steps before it, in the direction in which ``order`` sorts them.  Rows that agree on every
    step share a bucket, however many they are.
    """
    group = list(group)
    keyed = df.withColumn("__bucket", F.struct(*group, steps[0].alias("step_0")))
    counts = _bucket_counts(keyed)
    for i, step in enumerate(steps[1:], 1):
        large = counts.where(F.col("__n") > bucket_rows).select("__bucket", F.lit(True).alias("__large"))
        if large.isEmpty():
            break
        # Rows of the other buckets have no finer step.
        split = join_buckets(keyed, large, "left", max_broadcast_rows)
        finer = F.struct("__bucket.*", F.when(F.col("__large"), step).alias(f"step_{i}"))
        keyed = split.withColumn("__bucket", finer).drop("__large")
        counts = _bucket_counts(keyed)
    earlier = Window.partitionBy(*[F.col("__bucket")[key] for key in group]).orderBy("__bucket")
    start = F.coalesce(F.sum("__n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = join_buckets(keyed, counts.select("__bucket", start.alias("__start")), max_rows=max_broadcast_rows)
    within = Window.partitionBy("__bucket").orderBy(*[_ordered(c) for c in order])
    position = (F.col("__start") + F.row_number().over(within) - F.lit(1)).cast("int")
    return joined.withColumn(name, position).drop("__bucket", "__start")


def _bucket_counts(keyed: DataFrame) -> DataFrame:
    return materialize(keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n")))
