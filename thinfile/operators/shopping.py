"""Marketplace-order features, the shopping sub-score and its calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.columns import first_cut_band, half_up_int
from thinfile.functions.ranking import keyed_quantiles

DAYS_PER_MONTH = 30.44

# Shipped percentile cut points (p10, p25, p50, p75, p90) of the shopping
# scorecard: orders per month, order value CV, categories, dispute share.
DEFAULT_CUTS = {
    "purchase_frequency": (0.5, 0.8, 1.0, 1.5, 2.5),
    "order_value_cv": (0.05, 0.15, 0.35, 0.65, 1.2),
    "category_diversity": (1.0, 1.0, 1.0, 2.0, 3.0),
    "order_dispute_ratio": (0.0, 0.0, 0.0, 0.05, 0.15),
}
WEIGHTS = {"frequency": 0.30, "cv": 0.25, "categories": 0.20, "disputes": 0.25}
PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
PERCENTILE_NAMES = ("p10", "p25", "p50", "p75", "p90")


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Rows repeated with the same ``order_id`` are copies."""
    return orders.dropDuplicates(["order_id"])


def _span_days(first, last):
    return (F.unix_micros(last) - F.unix_micros(first)).cast("double") / F.lit(86_400_000_000.0)


def order_features(orders: DataFrame) -> DataFrame:
    """Per borrower: frequency, CV of positive amounts, categories, disputes."""
    o = distinct_orders(orders)
    cat = F.lower(F.col("category"))
    disputed = (
        F.coalesce(F.col("was_late"), F.lit(False))
        & F.col("review_score").isNotNull()
        & (F.col("review_score") != 0)
        & (F.col("review_score") <= 2)
    )
    pos = F.when(F.col("amount") > 0, F.col("amount"))
    agg = o.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchased_at").alias("_first"),
        F.max("purchased_at").alias("_last"),
        F.count(pos).alias("_positive"),
        F.stddev_pop(pos).alias("_sd"),
        F.avg(pos).alias("_mean"),
        F.count_distinct(F.when(cat != "", cat)).alias("_cats"),
        F.count_if(disputed).alias("disputed"),
    )
    span = _span_days(F.col("_first"), F.col("_last"))
    return agg.select(
        "borrower_id",
        "orders",
        span.alias("span_days"),
        (F.col("orders") / F.greatest(F.lit(1.0), span / F.lit(DAYS_PER_MONTH))).alias("purchase_frequency"),
        F.when(F.col("_positive") < 2, F.lit(0.0)).otherwise(F.col("_sd") / F.col("_mean")).alias("order_value_cv"),
        F.greatest(F.lit(1), F.col("_cats")).cast("long").alias("category_diversity"),
        "disputed",
        (F.col("disputed") / F.col("orders")).alias("order_dispute_ratio"),
    )


def score_orders(features: DataFrame, cuts: dict | None = None) -> DataFrame:
    cuts = cuts or DEFAULT_CUTS
    fb = first_cut_band(F.col("purchase_frequency"), cuts["purchase_frequency"])
    cb = F.lit(100) - first_cut_band(F.col("order_value_cv"), cuts["order_value_cv"])
    kb = first_cut_band(F.col("category_diversity"), cuts["category_diversity"])
    db = F.lit(100) - first_cut_band(F.col("order_dispute_ratio"), cuts["order_dispute_ratio"])
    banded = features.select("borrower_id", fb.alias("frequency_band"), cb.alias("cv_band"), kb.alias("category_band"), db.alias("dispute_band"))
    score = half_up_int(
        F.lit(WEIGHTS["frequency"]) * F.col("frequency_band")
        + F.lit(WEIGHTS["cv"]) * F.col("cv_band")
        + F.lit(WEIGHTS["categories"]) * F.col("category_band")
        + F.lit(WEIGHTS["disputes"]) * F.col("dispute_band")
    )
    return banded.withColumn("sub_score", score)


def ecommerce_score(orders: DataFrame, consenting: DataFrame, cuts: dict | None = None) -> DataFrame:
    """Shopping sub-score for each consenting borrower; no orders gives 0,
    not contributing."""
    released = orders.join(consenting.select("borrower_id"), "borrower_id", "left_semi")
    scored = score_orders(order_features(released), cuts)
    out = consenting.select("borrower_id").distinct().join(scored, "borrower_id", "left")
    has = F.col("sub_score").isNotNull()
    return out.select(
        "borrower_id",
        F.col("frequency_band").cast("int"),
        F.col("cv_band").cast("int"),
        F.col("category_band").cast("int"),
        F.col("dispute_band").cast("int"),
        F.coalesce(F.col("sub_score"), F.lit(0)).cast("int").alias("sub_score"),
        has.alias("contributing"),
    )


def calibration_features(orders: DataFrame) -> DataFrame:
    """Per-borrower features over delivered orders, as the calibration
    fits them: whole-day spans and sample CV of order totals."""
    o = distinct_orders(orders).where((F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull())
    cat = F.lower(F.col("category"))
    disputed = (F.col("delivered_at") > F.col("estimated_at")) & F.coalesce(F.col("review_score") <= 2, F.lit(False))
    agg = o.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("purchased_at").alias("_first"),
        F.max("purchased_at").alias("_last"),
        F.stddev_samp("amount").alias("_sd"),
        F.avg("amount").alias("_mean"),
        F.count_distinct(F.when(cat != "", cat)).alias("_cats"),
        F.count_if(disputed).alias("_disputed"),
    )
    whole_days = F.floor(_span_days(F.col("_first"), F.col("_last")))
    return agg.select(
        "borrower_id",
        (F.col("n") / F.greatest(F.lit(1.0), whole_days / F.lit(DAYS_PER_MONTH))).alias("purchase_frequency"),
        F.when(F.col("n") >= 2, F.try_divide(F.col("_sd"), F.col("_mean"))).alias("order_value_cv"),
        F.col("_cats").cast("double").alias("category_diversity"),
        (F.col("_disputed") / F.col("n")).alias("dispute_ratio"),
    ), o, disputed


CALIBRATION_FEATURES = ("purchase_frequency", "order_value_cv", "category_diversity", "dispute_ratio")


def _long(features: DataFrame, names) -> DataFrame:
    return features.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("v")) for n in names])
        ).alias("x")
    ).select("x.feature", "x.v")


def percentile_rows(long: DataFrame, approx: bool = False) -> DataFrame:
    """p10..p90 and ``n`` per feature of a long ``(feature, v)`` table."""
    if approx:
        q = F.percentile_approx("v", list(PERCENTILES), 10000)
        agg = long.where(F.col("v").isNotNull()).groupBy("feature").agg(q.alias("qs"), F.count("v").alias("n"))
        return agg.select(
            "feature", *[F.col("qs")[i].alias(nm) for i, nm in enumerate(PERCENTILE_NAMES)], "n"
        )
    return keyed_quantiles(long, ["feature"], "v", PERCENTILES, PERCENTILE_NAMES).select(
        "feature", *PERCENTILE_NAMES, "n"
    )


def _summary_row(name: str, value) -> list:
    return [F.lit(name).alias("feature"), *[F.lit(None).cast("double").alias(p) for p in PERCENTILE_NAMES],
            F.lit(None).cast("long").alias("n"), value.cast("double").alias("value")]


def ecommerce_calibration(orders: DataFrame, approx: bool = False) -> DataFrame:
    """Cut points of the shopping scorecard from delivered orders."""
    feats, delivered, disputed = calibration_features(orders)
    pct = percentile_rows(_long(feats, CALIBRATION_FEATURES), approx).withColumn("value", F.lit(None).cast("double"))
    totals = delivered.agg(
        F.avg("amount").alias("mean_order_value"),
        (F.count_if(disputed) / F.count(F.lit(1))).alias("dispute_rate"),
    )
    extra = totals.select(_summary_row("mean_order_value", F.col("mean_order_value"))).unionByName(
        totals.select(_summary_row("dispute_rate", F.col("dispute_rate")))
    )
    return pct.select("feature", *PERCENTILE_NAMES, F.col("n").cast("long"), "value").unionByName(extra)
