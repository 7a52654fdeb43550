"""Jobs that watch over the lending process: gates before scoring, fraud
rings, the monthly trend, the policy's record and the erasure of data whose
consent was withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.operators import consent as C
from thinfile.operators import identity as ID
from thinfile.operators import requests as RQ
from thinfile.operators import rings
from thinfile.operators import scoring as S
from thinfile.plans import applications as AP
from thinfile.plans import credit as CR
from thinfile.session import job_output_dir, table_path, write_table
from thinfile.sources import bank_payload as BP
from thinfile.sources.delimited import read_delimited
from thinfile.sources.tables import Tables, register_view


def load_delimited_ledger(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Ledger files read with types and written as a table; records that do
    not fit the fields go to a table of their own with their text. Both come
    from one pass that reads every field, as only that finds all bad records."""
    rows = read_delimited(spark, path)
    d = job_output_dir(spark, "delimited_ledger", out_dir)
    rows = rows.withColumn("table", F.when(F.col("record").isNull(), "ledger").otherwise("rejected"))
    write_table(rows, d, partition_by=["table"])
    return spark.read.schema(rows.schema).parquet(d).where("table = 'ledger'").drop("table", "record")


def fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    return rings.fraud_rings(Tables(spark, folder).kyc_attempts)


def onboarding_gates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The first gate that stops each application: identity, credit bureau or
    questionnaire. Applications that pass and the count per gate are written."""
    t = Tables(spark, folder)
    cur = AP.current_applications(t.loan_requests)
    identity = ID.kyc_status(t.kyc_attempts, t.loan_requests).select("borrower_id", F.col("status").alias("identity"))
    bureau = ID.bureau_gate(cur, t.bureau_registry).select("borrower_id", F.col("route").alias("bureau"))
    rows = cur.select("borrower_id", F.coalesce("valid", F.lit(False)).alias("answers_valid")).join(identity, "borrower_id", "left").join(bureau, "borrower_id", "left")
    blocked = (
        F.when(~F.col("identity").eqNullSafe("verified"), "identity")
        .when(F.col("bureau") == "route_to_traditional", "bureau")
        .when(~F.col("answers_valid"), "answers")
    )
    gates = rows.select("borrower_id", "identity", "bureau", "answers_valid", blocked.alias("blocked_by"))
    d = job_output_dir(spark, "onboarding_gates", out_dir)
    write_table(gates, table_path(d, "gates"))
    gates = spark.read.schema(gates.schema).parquet(table_path(d, "gates"))
    write_table(gates.where("blocked_by is null").select("borrower_id"), table_path(d, "may_be_scored"))
    write_table(gates.groupBy("blocked_by").agg(F.count("*").alias("applications")), table_path(d, "counts"))
    return gates


SCORE_BINS, BIN_POINTS, LEAST_SHARE = 10, 60, 0.0001


def portfolio_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, decisions, mean score and score drift of each month's applications."""
    requests = Tables(spark, folder).loan_requests
    store = RQ.upsert_applications(requests)
    return monthly_trend(store.join(AP._core_of_current(requests).select("borrower_id", "core_score"), "borrower_id", "left"))


def monthly_trend(apps: DataFrame) -> DataFrame:
    """One row per month of ``submitted_at``. ``psi`` compares the month's
    scores (``core_score``) with those of all earlier months; the window for
    it runs over one row per month."""
    decided = F.col("status").isin("Approve", "Reject")
    hours = (F.unix_micros("updated_at") - F.unix_micros("submitted_at")) / 3.6e9
    place = F.floor((F.col("core_score") - 300) / BIN_POINTS)
    place = F.when(place >= SCORE_BINS, SCORE_BINS - 1).otherwise(place)
    months = apps.groupBy(F.trunc("submitted_at", "month").alias("month")).agg(
        F.count("*").alias("applications"),
        F.count_if(F.col("status") == "Approve").alias("approved"),
        F.count_if(F.col("status") == "Reject").alias("rejected"),
        F.avg(F.when(decided, hours)).alias("decision_hours"),
        F.avg("core_score").alias("mean_score"),
        *[F.count_if(place == i).alias(f"n{i}") for i in range(SCORE_BINS)],
    )
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumns({f"before{i}": F.coalesce(F.sum(f"n{i}").over(earlier), F.lit(0)) for i in range(SCORE_BINS)})
    own, before = (sum(F.col(f"{name}{i}") for i in range(SCORE_BINS)) for name in ("n", "before"))
    share = lambda n, total: F.greatest(F.col(n) / F.nullif(total, F.lit(0)), F.lit(LEAST_SHARE))
    parts = [(share(f"n{i}", own), share(f"before{i}", before)) for i in range(SCORE_BINS)]
    psi = F.when((own > 0) & (before > 0), sum((a - b) * F.ln(a / b) for a, b in parts))
    approval = F.floor(100 * F.col("approved") / F.col("applications") + 0.5).cast("int")
    return months.select("month", "applications", "approved", "rejected", approval.alias("approval_pct"), "decision_hours", "mean_score", psi.alias("psi"))


def policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many held-out applicants each tier of the lending policy takes in, and how many defaulted."""
    return tier_record(CR.credit_predictions(spark, folder))


def tier_record(scored: DataFrame) -> DataFrame:
    """Applicants and defaults per tier of ``score``, and both rates for a
    floor at that tier; ``target`` is 1 for a default."""
    spark = scored.sparkSession
    tiers = spark.createDataFrame([(i, row[1], row[2]) for i, row in enumerate(S.POLICY)], "place int, tier string, decision string")
    counts = scored.select(S.tier_columns("score")[0], "target").groupBy("tier").agg(F.count("*").alias("n"), F.count_if(F.col("target") == 1).alias("bad"))
    rows = tiers.join(counts, "tier", "left").select("place", "tier", "decision", F.coalesce("n", F.lit(0)).alias("applicants"), F.coalesce("bad", F.lit(0)).alias("defaults"))
    better = Window.orderBy("place")
    taken, lost = F.sum("applicants").over(better), F.sum("defaults").over(better)
    everyone = F.sum("applicants").over(Window.partitionBy())
    rate = lambda part, whole: F.when(whole > 0, part / whole)
    return rows.select(
        "tier", "decision", "applicants", "defaults",
        rate(F.col("defaults"), F.col("applicants")).alias("default_rate"),
        rate(taken, everyone).alias("approval_rate"),
        rate(lost, taken).alias("book_default_rate"),
    )


def erase_revoked_data(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Delete stored data whose consent was withdrawn, with a receipt per borrower and source.

    Writes orders, reviews and requests without the erased data under their
    table names, so the output folder can take the place of the input. What
    is derived from them (shop and merchant sub-scores, parsed bank
    statements) is made anew from what is left.
    """
    t = Tables(spark, folder)
    revoked = C.revoked_consents(t.consent_log, as_of).checkpoint()
    orders, reviews, requests = t.shop_orders, t.merchant_reviews, t.loan_requests
    d = job_output_dir(spark, "erase_revoked_data", out_dir)
    kept = {
        "shop_orders": C.without_revoked(orders, revoked, "ecommerce"),
        "merchant_reviews": C.without_revoked(reviews, revoked, "merchantRatings"),
        "loan_requests": C.clear_revoked(requests, revoked, "behaviour", "bank_payload"),
    }
    paths = {name: write_table(rows, table_path(d, f"{name}.parquet")) for name, rows in kept.items()}
    held = {"ecommerce": orders, "merchantRatings": reviews, "behaviour": requests.where("bank_payload is not null")}
    receipts = C.erasure_receipts(revoked, held)
    write_table(receipts.withColumn("erased_at", F.current_timestamp()), table_path(d, "erasure_log"), mode="append")
    left = register_view(table_path(d, "view"), folder, paths)
    write_table(AP.ecommerce_sub_scores(spark, left, as_of)[0], table_path(d, "shop_scores"))
    write_table(AP.merchant_sub_scores(spark, left, as_of)[0], table_path(d, "merchant_scores"))
    write_table(BP.bank_payload_ledger(Tables(spark, left).loan_requests), table_path(d, "bank_ledger"))
    return receipts
