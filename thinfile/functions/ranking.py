"""Skew-safe exact ranks, prefix sums and quantiles.

Exact quantiles and running totals are the one place where a naive Spark
plan collapses into a single task: a window without ``partitionBy`` (or a
hot key) sorts everything in one task, and the exact ``percentile``
aggregate buffers a whole group's values in one task.

The helpers here never do that. Rows are first reduced to distinct
``(key, value)`` pairs with summed measures (map-side combine), then
range-partitioned on ``(key, value)`` so that even one hot key spreads over
many tasks in value order. Each task computes local prefix sums, and the
per-task totals (at most one row per key and partition) give each task its
offset. Every step works on bounded partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thinfile.session import broadcast_if_small, shuffle_partitions


def value_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    measures: dict[str, object] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Per key and distinct non-null ``value``: the summed measures and the
    sums over all strictly smaller values of the same key.

    Returns columns ``keys..., value, <m>, <m>_below`` for every measure
    ``m`` (default one measure ``cnt`` counting rows).
    """
    keys = list(keys)
    measures = measures or {"cnt": F.lit(1)}
    names = list(measures)
    base = df.where(F.col(value).isNotNull()).select(
        *[F.col(k) for k in keys],
        F.col(value),
        *[F.col(m) if isinstance(e, str) and e == m else _as_col(e).alias(m) for m, e in measures.items()],
    )
    distinct = base.groupBy(*keys, value).agg(*[F.sum(m).alias(m) for m in names])
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = _pinned(distinct.repartitionByRange(n, *[F.col(k) for k in keys], F.col(value)))
    local_w = (
        Window.partitionBy("_pid", *keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.select(
        "*", *[F.coalesce(F.sum(m).over(local_w), F.lit(0)).alias(f"_{m}_local") for m in names]
    )
    totals = ranged.groupBy(*keys, "_pid").agg(*[F.sum(m).alias(f"_{m}_part") for m in names])
    off_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_pid",
        *[F.coalesce(F.sum(f"_{m}_part").over(off_w), F.lit(0)).alias(f"_{m}_off") for m in names],
    )
    joined = local.join(offsets, on=[*keys, "_pid"], how="inner")
    return joined.select(
        *keys,
        value,
        *[F.col(m) for m in names],
        *[(F.col(f"_{m}_off") + F.col(f"_{m}_local")).alias(f"{m}_below") for m in names],
    )


def _pinned(ranged: DataFrame) -> DataFrame:
    """Tag each row with its range partition and materialise the result.

    The range bounds come from sampling, so two evaluations of the same
    plan could cut at different places. Both the per-partition totals and
    the local prefix sums must see the same cut, so the tagged rows are
    checkpointed to the session's checkpoint folder and read once.
    """
    return ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def _as_col(e):
    if isinstance(e, str):
        return F.col(e)
    return e


def keyed_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles per key.

    The quantile at ``q`` is taken at zero-based position ``q*(n-1)`` of the
    ascending non-null values, interpolating between the two neighbours, as
    Spark's exact ``percentile`` does. Returns ``keys..., n, <name>...``.
    """
    keys = list(keys)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    ranks = value_prefix_sums(df, keys, value)
    counts = ranks.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)])
    pos = (
        counts.select(*keys, "n", F.explode(wanted).alias("t"))
        .select(*keys, "n", F.col("t.qi").alias("qi"), (F.col("t.q") * (F.col("n") - 1)).alias("pos"))
        .withColumn("lo_rank", F.floor("pos").cast("long"))
        .withColumn("hi_rank", F.least(F.col("lo_rank") + 1, F.col("n") - 1))
    )
    targets = pos.select(
        *keys,
        "qi",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("lo_rank").alias("r")),
                F.struct(F.lit(1).alias("side"), F.col("hi_rank").alias("r")),
            )
        ).alias("t"),
    ).select(*[F.col(k).alias(f"_t_{k}") for k in keys], "qi", "t.side", "t.r")
    targets = broadcast_if_small(targets)
    cond = [F.col(f"_t_{k}").eqNullSafe(F.col(k)) for k in keys] + [
        F.col("cnt_below") <= F.col("r"),
        F.col("r") < F.col("cnt_below") + F.col("cnt"),
    ]
    hits = targets.join(ranks, on=cond, how="inner").groupBy(*[f"_t_{k}" for k in keys], "qi").agg(
        F.max(F.when(F.col("side") == 0, F.col(value))).alias("lo_val"),
        F.max(F.when(F.col("side") == 1, F.col(value))).alias("hi_val"),
    )
    hits = hits.select(*[F.col(f"_t_{k}").alias(k) for k in keys], "qi", "lo_val", "hi_val")
    interp = pos.join(hits, on=[*keys, "qi"], how="inner").select(
        *keys,
        "n",
        "qi",
        (F.col("lo_val") + (F.col("pos") - F.col("lo_rank")) * (F.col("hi_val") - F.col("lo_val"))).alias("qv"),
    )
    return interp.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("qv"))).alias(name) for i, name in enumerate(names)]
    )


def global_quantiles(df: DataFrame, value: str, probs: Sequence[float], names=None) -> DataFrame:
    """Exact quantiles over the whole table, as one row (``n`` and names)."""
    keyed = df.select(F.lit(0).alias("_all"), F.col(value))
    out = keyed_quantiles(keyed, ["_all"], value, probs, names)
    return out.drop("_all")


def row_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Zero-based row number of every row within its key, in ``order``
    (which must make rows unique within a key), plus ``_n`` rows per key.

    Range partitioning on ``(keys, order)`` splits hot keys across tasks;
    per-task offsets come from a small table of per-task totals.
    """
    keys = list(keys)
    order = list(order)
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = _pinned(df.repartitionByRange(n, *[F.col(c) for c in keys + order]))
    local_w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w) - 1)
    totals = ranged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_part"))
    off_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    tot_w = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_pid",
        F.coalesce(F.sum("_part").over(off_w), F.lit(0)).alias("_off"),
        F.sum("_part").over(tot_w).alias("_n"),
    )
    out = local.join(offsets, on=[*keys, "_pid"], how="inner")
    return out.withColumn("_rank", F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off")


def prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, object],
    num_partitions: int | None = None,
) -> DataFrame:
    """For every row, the maximum of each expression in ``values`` over the
    earlier rows of its key in ``order`` (the row itself excluded).

    Rows are range-partitioned on ``(keys, order)``, so a key with a very
    large share of rows still spans many tasks; each task takes local
    running maxima, and the maxima of earlier tasks come from a small table
    with one row per key and task.
    """
    keys = list(keys)
    order = list(order)
    n = num_partitions or shuffle_partitions(df.sparkSession)
    base = df.select("*", *[_as_col(e).alias(f"_pm_{k}") for k, e in values.items()])
    ranged = _pinned(base.repartitionByRange(n, *[F.col(c) for c in keys + order]))
    local_w = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.max(f"_pm_{k}").over(local_w).alias(f"_pl_{k}") for k in values])
    parts = ranged.groupBy(*keys, "_pid").agg(*[F.max(f"_pm_{k}").alias(f"_pp_{k}") for k in values])
    off_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, "_pid", *[F.max(f"_pp_{k}").over(off_w).alias(f"_po_{k}") for k in values])
    j = local.join(offsets, on=[*keys, "_pid"], how="inner")
    out = j.select(
        *df.columns,
        *[F.greatest(F.col(f"_pl_{k}"), F.col(f"_po_{k}")).alias(k) for k in values],
    )
    return out
