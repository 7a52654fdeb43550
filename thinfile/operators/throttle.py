"""Rate limits replayed over identity-check attempts.

Both limiters forget everything after ten quiet minutes, so a borrower's
attempts fall into runs that can be replayed apart. Only a run without such a
pause is sequential, and it is read row by row with a few numbers of state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLIDING_LIMIT, SLIDING_SECONDS = 3, 600
ANCHORED_LIMIT, ANCHORED_SECONDS = 5, 60


def quiet_runs(attempts: DataFrame) -> DataFrame:
    """Adds ``run``: attempts of one borrower in different runs are more than
    ten minutes apart. Runs join neighbouring ten-minute slots with attempts,
    so the window sees one row per slot however many attempts it holds."""
    slot = F.floor(F.unix_seconds("ts") / SLIDING_SECONDS)
    rows = attempts.withColumn("slot", slot)
    in_time = Window.partitionBy("borrower_id").orderBy("slot")
    slots = rows.select("borrower_id", "slot").distinct()
    slots = slots.withColumn("first", F.coalesce(F.col("slot") - F.lag("slot").over(in_time) > 1, F.lit(True)))
    slots = slots.select(F.col("borrower_id").alias("b"), F.col("slot").alias("s"), F.max(F.when(F.col("first"), F.col("slot"))).over(in_time).alias("run"))
    return rows.join(slots, F.col("borrower_id").eqNullSafe(F.col("b")) & (F.col("slot") == F.col("s"))).drop("slot", "b", "s")


def throttle(attempts: DataFrame) -> DataFrame:
    """Which attempts each limiter allows, in order of time and id.

    ``sliding`` allows an attempt while fewer than three allowed ones lie in
    the ten minutes up to it. ``anchored`` opens a minute at an attempt and
    allows the first five in it. Returns one row per attempt and ``mode``;
    ``retry_after`` is the wait in seconds of a refused attempt.
    """
    second = 1_000_000

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, allowed, opened, count = None, [], 0, 0
        for batch in batches:
            sliding, anchored = [], []
            for borrower, run, at in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                if (borrower, run) != current:
                    current, allowed, opened, count = (borrower, run), [], None, 0
                free_at = allowed[0] + SLIDING_SECONDS * second if len(allowed) == SLIDING_LIMIT else at
                if free_at <= at:
                    allowed = [*allowed, at][-SLIDING_LIMIT:]
                sliding.append(-((at - free_at) // second) if free_at > at else None)
                if opened is None or at - opened >= ANCHORED_SECONDS * second:
                    opened, count = at, 0
                count += 1
                anchored.append(-((at - opened - ANCHORED_SECONDS * second) // second) if count > ANCHORED_LIMIT else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(sliding, pa.int64()), pa.array(anchored, pa.int64())], names=["attempt_id", "borrower_id", "at", "sliding", "anchored"])

    rows = quiet_runs(attempts.select("attempt_id", "borrower_id", "ts")).select("attempt_id", "borrower_id", "run", F.unix_micros("ts").alias("at"))
    rows = rows.repartition("borrower_id", "run").sortWithinPartitions("borrower_id", "run", "at", "attempt_id")
    waits = rows.mapInArrow(replay, "attempt_id long, borrower_id string, at long, sliding long, anchored long")
    modes = F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), F.col(m).alias("wait")) for m in ("sliding", "anchored")]))
    return waits.select("attempt_id", "borrower_id", F.timestamp_micros("at").alias("ts"), modes.alias("m")).select(
        "attempt_id", "borrower_id", "ts", "m.mode", F.col("m.wait").isNull().alias("allowed"), F.col("m.wait").alias("retry_after")
    )
