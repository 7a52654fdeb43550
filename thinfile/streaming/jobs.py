"""Structured Streaming jobs over the event tables.

Each stream reads a table's files as they arrive and keeps its state in a
checkpoint folder, so a stopped query resumes where it left off. State is
kept in forms that do not depend on arrival order (maxima and minima per
key), so late and repeated events land in the same final state as a batch
run over the whole table. Sinks are written per micro-batch under the batch
id, so a replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import sys

import os

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.operators import consent as C
from thinfile.operators import fraud as FR
from thinfile.operators import identity as ID
from thinfile.operators import requests as RQ
from thinfile.operators.throttle import SLIDING_SECONDS, quiet_runs, throttle
from thinfile.session import forget_results, job_output_dir, table_path
from thinfile.sources.tables import read_table, table_location


# Executors need only pyspark, numpy and pandas: the batch functions of
# this module travel with the task by value instead of by module import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream. A table stored as one file is streamed
    from its folder with a file-name filter; a table stored as a folder of
    files is streamed from that folder."""
    schema = read_table(spark, folder, name).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    loc = table_location(folder, name)
    local = loc.replace("file:", "")
    if "://" not in loc and os.path.isfile(local):
        return r.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return r.parquet(loc)


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _batch_writer(path: str):
    """foreachBatch sink that writes each batch under its id (overwrite), so
    a replayed batch replaces its own rows."""

    def write(df: DataFrame, batch_id: int):
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written so far; an empty table only where none was."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- consent
_CONSENT_STATE = "borrower_id string, source_id string, last_grant struct<ts:timestamp,event_id:bigint>, last_revoke struct<ts:timestamp,event_id:bigint>, batch int"


def stream_consent_state(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Consent kept current from the consent event stream. The per-key
    state (latest grant, latest revoke) is a maximum, so late and repeated
    events change nothing about the result, and it never expires."""
    d = job_output_dir(spark, "stream_consent_state", out_dir)
    ev = _stream(spark, folder, "consent_log")
    key = F.struct("ts", "event_id")
    all_keys = ev.groupBy("borrower_id", F.coalesce(F.col("source_id"), F.lit("(none)")).alias("source_id")).agg(
        F.max(F.when((F.col("type") == C.GRANTED) & C.known_source(), key)).alias("last_grant"),
        F.max(F.when((F.col("type") == C.REVOKED) & C.known_source(), key)).alias("last_revoke"),
    )
    updates = table_path(d, "updates")
    _run(all_keys.writeStream.outputMode("update").foreachBatch(_batch_writer(updates)), table_path(d, "checkpoint"))
    return consent_state_view(spark, updates)


def consent_state_view(spark: SparkSession, updates: str) -> DataFrame:
    """Current consent table from the update batches: the latest batch's
    row per key wins."""
    rows = _read_batches(spark, updates, _CONSENT_STATE)
    latest = rows.groupBy("borrower_id", "source_id").agg(F.max(F.struct("batch", "last_grant", "last_revoke")).alias("_r"))
    state = latest.select("borrower_id", "source_id", F.col("_r.last_grant").alias("last_grant"), F.col("_r.last_revoke").alias("last_revoke"))
    known = state.where(F.col("source_id").isin(*C.SOURCES))
    st = C.state_columns(known)
    grid = state.select("borrower_id").distinct().select("borrower_id", F.explode(F.array(*[F.lit(s) for s in C.SOURCES])).alias("source_id"))
    out = grid.join(st, ["borrower_id", "source_id"], "left")
    return out.select("borrower_id", "source_id", F.coalesce("consented", F.lit(False)).alias("consented"), "granted_at", "revoked_at")


# ---------------------------------------------------------------- devices
_DEVICE_STATE = "identity string, device string, first struct<ts:timestamp,attempt_id:bigint>, batch int"


def stream_device_alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Device count and alert time per verified identity from the identity
    check stream. State is the first registration per identity and device,
    so the alert time (the second device's first appearance) does not
    depend on arrival order. New alerts are appended once to an alert
    table."""
    d = job_output_dir(spark, "stream_device_alerts", out_dir)
    ev = _stream(spark, folder, "kyc_attempts")
    regs = ev.where((F.col("document_type") == "aadhaar") & _verified_expr()).select(
        "ts", "attempt_id", "device", ID.strip_ws(F.col("document_number")).alias("identity")
    )
    per_device = regs.groupBy("identity", "device").agg(F.min(F.struct("ts", "attempt_id")).alias("first"))
    updates = table_path(d, "updates")
    alerts_path = table_path(d, "alerts")

    def sink(df: DataFrame, batch_id: int):
        df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")
        view = device_alert_view(spark, updates)
        seen = _read_batches(spark, alerts_path, "identity_hash string, alert_at timestamp, batch int")
        # a replayed batch writes its own alerts again
        seen = seen.where(F.col("batch") != batch_id)
        new = view.where("alert").join(seen.select("identity_hash"), "identity_hash", "left_anti")
        new.select("identity_hash", "alert_at").withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{alerts_path}/batch={batch_id}"
        )

    _run(per_device.writeStream.outputMode("update").foreachBatch(sink), table_path(d, "checkpoint"))
    return device_alert_view(spark, updates)


def _verified_expr() -> F.Column:
    """The document-check verification rule, as used by kyc_checks."""
    return ID.check_columns()["verified"]


def device_alert_view(spark: SparkSession, updates: str) -> DataFrame:
    rows = _read_batches(spark, updates, _DEVICE_STATE)
    latest = rows.groupBy("identity", "device").agg(F.min("first").alias("first"))
    return _second_devices(latest)


def _second_devices(firsts: DataFrame) -> DataFrame:
    """Devices and alert time of each identity, from the ``first`` registration of each of its devices."""
    earliest = firsts.groupBy("identity").agg(F.count(F.lit(1)).alias("device_count"), F.min("first").alias("earliest"))
    later = firsts.join(earliest, "identity").where(F.col("first") > F.col("earliest"))
    second = later.groupBy("identity").agg(F.min("first").alias("second"))
    return earliest.join(second, "identity", "left").select(
        F.sha2("identity", 256).alias("identity_hash"),
        "device_count",
        (F.col("device_count") >= 2).alias("alert"),
        F.col("second.ts").alias("alert_at"),
    )


def device_alerts_batch(attempts: DataFrame) -> DataFrame:
    """The same result computed over a whole table."""
    reg = ID.registrations(attempts)
    per_device = reg.groupBy("identity", "device").agg(F.min(F.struct("ts", "attempt_id")).alias("first"))
    return _second_devices(per_device)


# ---------------------------------------------------------------- payments
WATERMARK = "6 hours"


def stream_transaction_flags(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Payment-window flags over the payment stream. Events behind the
    6-hour watermark may be dropped; repeated event ids count once. Each
    micro-batch lands in a staging table; days whose window (plus the
    watermark delay) has closed are flagged once into the flags table. Days
    still open are flagged anew whenever the result is read."""
    d = job_output_dir(spark, "stream_transaction_flags", out_dir)
    ev = _stream(spark, folder, "pay_events")
    deduped = ev.withWatermark("ts", WATERMARK).dropDuplicatesWithinWatermark(["event_id"])
    staging = table_path(d, "staging")
    flags_path = table_path(d, "flags")
    schema = read_table(spark, folder, "pay_events").schema

    def sink(df: DataFrame, batch_id: int):
        df.write.mode("overwrite").parquet(f"{staging}/batch={batch_id}")
        _flush_closed_days(spark, staging, flags_path, schema, batch_id)

    _run(deduped.writeStream.outputMode("append").foreachBatch(sink), table_path(d, "checkpoint"))
    flags = FR.window_flags_from(_read_batches(spark, staging, schema).dropDuplicates(["event_id"]))
    closed = _read_batches(spark, flags_path, flags.schema).select(*flags.columns)
    return closed.unionByName(flags.join(closed.select("borrower_id", "day"), ["borrower_id", "day"], "left_anti"))


def _flush_closed_days(spark, staging, flags_path, schema, batch_id):
    rows = _read_batches(spark, staging, schema).dropDuplicates(["event_id"])
    flags = FR.window_flags_from(rows)
    hi = rows.agg(F.max("ts").alias("m")).first()["m"]
    if hi is None:
        return
    cutoff = F.lit(hi).cast("timestamp") - F.expr(f"INTERVAL {WATERMARK}")
    flags = flags.where(F.date_add(F.col("day"), 1).cast("timestamp") <= cutoff)
    # a replayed batch flags its own days again
    done = _read_batches(spark, flags_path, "borrower_id string, day date, batch int").where(F.col("batch") != batch_id)
    new = flags.join(done.select("borrower_id", "day"), ["borrower_id", "day"], "left_anti")
    new.write.mode("overwrite").parquet(f"{flags_path}/batch={batch_id}")


# ---------------------------------------------------------------- throttle
def throttle_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which identity-check attempts a sliding (3 per 10 minutes, accepted
    ones counted) and an anchored (5 per minute) limiter allow."""
    return throttle(read_table(spark, folder, "kyc_attempts"))


#: How long attempts wait for earlier ones that are still on their way.
THROTTLE_DELAY_SECONDS = 3600
_ATTEMPT = "attempt_id long, borrower_id string, ts timestamp"
_DECISION = _ATTEMPT + ", mode string, allowed boolean, retry_after long"


def stream_throttle(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same limits over the stream of attempts, in whatever order they come.

    An attempt waits until the watermark, an hour behind the latest attempt,
    has passed its run of attempts. Then the run is decided and written once,
    so a batch reads only what waits. An attempt that comes later still counts:
    its borrower is decided anew, and the new decisions replace the old ones.
    Runs that are open when the result is read are decided on what is there.
    """
    d = job_output_dir(spark, "stream_throttle", out_dir)
    landed, waiting, decided = (table_path(d, name) for name in ("attempts", "waiting", "decisions"))
    ev = _stream(spark, folder, "kyc_attempts").select("attempt_id", "borrower_id", "ts")
    slot = lambda ts: F.floor(F.unix_seconds(ts) / SLIDING_SECONDS)

    def watermark(batch_id: int) -> F.Column:
        latest = _read_batches(spark, landed, _ATTEMPT + ", batch int").where(F.col("batch") <= batch_id).agg(F.max("ts")).first()[0]
        return F.lit(latest).cast("timestamp") - F.make_dt_interval(secs=F.lit(THROTTLE_DELAY_SECONDS))

    def sink(df: DataFrame, batch_id: int):
        before = watermark(batch_id - 1)
        df.write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        new = spark.read.schema(_ATTEMPT).parquet(f"{landed}/batch={batch_id}")
        undecided = new
        if batch_id:
            undecided = new.unionByName(spark.read.schema(_ATTEMPT).parquet(f"{waiting}/batch={batch_id - 1}"))
            late = new.where(slot(F.col("ts")) <= slot(before) + 1).select("borrower_id").distinct()
            if not late.isEmpty():
                earlier = _read_batches(spark, landed, _ATTEMPT + ", batch int").where(F.col("batch") < batch_id).drop("batch")
                undecided = undecided.unionByName(earlier.join(late, "borrower_id", "left_semi").select(*new.columns)).distinct()
        runs = quiet_runs(undecided)
        ends = runs.groupBy("borrower_id", "run").agg((slot(F.max("ts")) + 1 < slot(watermark(batch_id))).alias("over"))
        marked = runs.join(ends.withColumnsRenamed({"borrower_id": "b", "run": "r"}), F.col("borrower_id").eqNullSafe(F.col("b")) & (F.col("run") == F.col("r")))
        marked = marked.select(*new.columns, "over").checkpoint()
        throttle(marked.where("over")).write.mode("overwrite").parquet(f"{decided}/batch={batch_id}")
        marked.where("not over").drop("over").write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}")

    _run(ev.writeStream.foreachBatch(sink), table_path(d, "checkpoint"))
    left = _read_batches(spark, waiting, _ATTEMPT + ", batch int")
    last = left.agg(F.max("batch")).first()[0]
    left = left.where(F.col("batch") == F.lit(last)).drop("batch")
    final = _read_batches(spark, decided, _DECISION + ", batch int").join(left.select("attempt_id"), "attempt_id", "left_anti")
    newest = final.groupBy("attempt_id", "mode").agg(F.max_by(F.struct("borrower_id", "ts", "allowed", "retry_after"), "batch").alias("d"))
    return newest.select("attempt_id", "d.borrower_id", "d.ts", "mode", "d.allowed", "d.retry_after").unionByName(throttle(left))


# ---------------------------------------------------------------- scores
def stream_scores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score loan requests as they arrive. A micro-batch scores the borrowers
    that it names, from all their requests so far; their rows in the
    application store are replaced, all others stay. The prediction log gains
    one row per scored submit write. Everything is written under the batch's
    id, so a batch that is replayed replaces its own rows."""
    from thinfile.plans import portfolio as PF

    d = job_output_dir(spark, "stream_scores", out_dir)
    staging, store, log_path = (table_path(d, name) for name in ("staging", "store", "prediction_log"))
    ev = _stream(spark, folder, "loan_requests")

    def sink(df: DataFrame, batch_id: int):
        df.write.mode("overwrite").parquet(f"{staging}/batch={batch_id}")
        new = spark.read.schema(df.schema).parquet(f"{staging}/batch={batch_id}")
        requests = _read_batches(spark, staging, df.schema).join(new.select("borrower_id").distinct(), "borrower_id", "left_semi").select(*df.columns)
        view = _staged_folder(spark, folder, requests, d, batch_id)
        scored = PF.score_portfolio(spark, view, out_dir=table_path(d, "runs"), run=str(batch_id))
        scored.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
        seen = _read_batches(spark, log_path, "write_id long, batch int").where(F.col("batch") < batch_id)
        predicted = RQ.validate_requests(new).where("valid").join(seen, "write_id", "left_anti")
        predicted.select("write_id", "borrower_id", F.current_timestamp().alias("scored_at")).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        forget_results(view)

    _run(ev.writeStream.foreachBatch(sink), table_path(d, "checkpoint"))
    stored = spark.read.parquet(store)
    columns = [c for c in stored.columns if c not in ("borrower_id", "batch")]
    newest = stored.groupBy("borrower_id").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select("borrower_id", "row.*")


def _staged_folder(spark, folder, staged: DataFrame, d: str, batch_id: int) -> str:
    """A table folder name that reads the staged write log and every other
    table from the source folder as it stands."""
    from thinfile.sources.tables import register_view

    path = table_path(d, f"staged_requests={batch_id}")
    staged.write.mode("overwrite").parquet(path)
    return register_view(f"{d}/view={batch_id}", folder, {"loan_requests": path})
