"""Business-review features: lexicon sentiment, disputes, rating trend, the
review sub-score and its calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.columns import clip, first_cut_band, half_up_int
from thinfile.functions.ranking import row_ranks
from thinfile.operators.shopping import PERCENTILE_NAMES, _long, _summary_row, percentile_rows

# Sentiment lexicon: 30 positive and 31 negative words, and the 22 dispute
# keywords, as the scorecard was calibrated with.
POSITIVE_WORDS = (
    "good", "great", "excellent", "amazing", "awesome", "best", "love",
    "wonderful", "fantastic", "perfect", "nice", "friendly", "helpful",
    "clean", "fresh", "recommend", "outstanding", "superb", "delicious",
    "quality", "professional", "reliable", "impressive", "satisfied",
    "pleasant", "comfortable", "beautiful", "fast", "quick", "efficient",
)
NEGATIVE_WORDS = (
    "bad", "terrible", "awful", "worst", "horrible", "poor", "rude",
    "slow", "dirty", "cold", "stale", "overpriced", "disappointing",
    "disgusting", "mediocre", "unprofessional", "broken", "wrong",
    "complaint", "refund", "waste", "never", "avoid", "scam", "fraud",
    "fake", "liar", "cheated", "ripoff", "overcharged", "unacceptable",
)
DISPUTE_KEYWORDS = (
    "refund", "complaint", "dispute", "return", "exchange", "broken",
    "defective", "damaged", "wrong", "missing", "fraud", "scam",
    "cheated", "misleading", "false", "fake", "overcharged", "ripoff",
    "report", "sued", "lawyer", "compensation",
)

# Shipped cut points (p10, p25, p50, p75, p90) of the review scorecard.
DEFAULT_CUTS = {
    "mean_rating": (2.5, 3.0, 3.75, 4.5, 5.0),
    "sentiment": (-0.4, -0.1, 0.2, 0.55, 0.8),
    "review_count": (5.0, 12.0, 30.0, 75.0, 180.0),
    "dispute_ratio": (0.0, 0.02, 0.06, 0.12, 0.22),
}
WEIGHTS = {"rating": 0.35, "sentiment": 0.25, "volume": 0.15, "disputes": 0.25}
TREND_STEP = 0.2
TREND_POINTS = 10


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.dropDuplicates(["review_id"])


def tokens(text) -> F.Column:
    """Distinct all-letter tokens of the lower-cased text, split at every
    character outside a-z, 0-9 and underscore."""
    parts = F.split(F.lower(text), "[^a-z0-9_]+")
    return F.array_distinct(F.filter(parts, lambda t: t.rlike("^[a-z]+$")))


def _words(ws) -> F.Column:
    return F.array(*[F.lit(w) for w in ws])


def has_text() -> F.Column:
    return F.col("text").isNotNull() & (F.col("text") != "")


def review_sentiment(reviews: DataFrame) -> DataFrame:
    r = distinct_reviews(reviews).withColumn("_tok", tokens(F.col("text")))
    pos = F.size(F.array_intersect(F.col("_tok"), _words(POSITIVE_WORDS)))
    neg = F.size(F.array_intersect(F.col("_tok"), _words(NEGATIVE_WORDS)))
    out = r.select(
        "review_id",
        "borrower_id",
        F.when(has_text(), pos).otherwise(F.lit(0)).cast("int").alias("positives"),
        F.when(has_text(), neg).otherwise(F.lit(0)).cast("int").alias("negatives"),
        has_text().alias("_has_text"),
    )
    s = F.when((F.col("positives") + F.col("negatives")) == 0, F.lit(0.0)).otherwise(
        (F.col("positives") - F.col("negatives")) / (F.col("positives") + F.col("negatives"))
    )
    return out.withColumn("sentiment", s.cast("double"))


def _disputed_flag() -> F.Column:
    return has_text() & F.arrays_overlap(tokens(F.col("text")), _words(DISPUTE_KEYWORDS))


def review_dispute_ratio(reviews: DataFrame) -> DataFrame:
    r = distinct_reviews(reviews)
    agg = r.groupBy("borrower_id").agg(
        F.count_if(has_text()).alias("texts"),
        F.count_if(F.coalesce(_disputed_flag(), F.lit(False))).alias("disputed"),
    )
    return agg.select(
        "borrower_id",
        "texts",
        "disputed",
        F.when(F.col("texts") == 0, F.lit(0.0)).otherwise(F.col("disputed") / F.col("texts")).alias("review_dispute_ratio"),
    )


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Mean rating and later-half minus earlier-half mean per business.

    Ranks come from the skew-safe ranker, so a business with a very large
    share of all reviews still spreads over many tasks.
    """
    r = distinct_reviews(reviews).select(
        "borrower_id",
        "review_id",
        F.coalesce(F.col("review_date"), F.lit("1970-01-01").cast("date")).alias("_d"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("_r"),
    )
    ranked = row_ranks(r, ["borrower_id"], ["_d", "review_id"])
    half = F.floor(F.col("_n") / 2)
    early = ranked.select(
        "borrower_id", "_n", "_r", (F.col("_rank") < half).alias("_early")
    )
    agg = early.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("_r").alias("mean_rating"),
        F.avg(F.when(F.col("_early"), F.col("_r"))).alias("_m1"),
        F.avg(F.when(~F.col("_early"), F.col("_r"))).alias("_m2"),
    )
    return agg.select(
        "borrower_id",
        "reviews",
        "mean_rating",
        F.when(F.col("reviews") < 4, F.lit(0.0)).otherwise(F.col("_m2") - F.col("_m1")).alias("trend"),
    )


def review_features(reviews: DataFrame) -> DataFrame:
    trend = rating_trend(reviews)
    sent = review_sentiment(reviews).where(F.col("_has_text")).groupBy("borrower_id").agg(
        F.avg("sentiment").alias("sentiment")
    )
    disp = review_dispute_ratio(reviews)
    return (
        trend.join(sent, "borrower_id", "left")
        .join(disp.select("borrower_id", "review_dispute_ratio"), "borrower_id", "left")
        .select(
            "borrower_id",
            "mean_rating",
            "trend",
            F.coalesce(F.col("sentiment"), F.lit(0.0)).alias("sentiment"),
            F.col("reviews").cast("double").alias("volume"),
            "review_dispute_ratio",
        )
    )


def score_reviews(features: DataFrame, cuts: dict | None = None) -> DataFrame:
    cuts = cuts or DEFAULT_CUTS
    rb = first_cut_band(F.col("mean_rating"), cuts["mean_rating"])
    rb = (
        F.when(F.col("trend") > TREND_STEP, rb + TREND_POINTS)
        .when(F.col("trend") < -TREND_STEP, rb - TREND_POINTS)
        .otherwise(rb)
    )
    rb = clip(rb, 0, 100)
    sb = first_cut_band(F.col("sentiment"), cuts["sentiment"])
    vb = first_cut_band(F.col("volume"), cuts["review_count"])
    db = F.lit(100) - first_cut_band(F.col("review_dispute_ratio"), cuts["dispute_ratio"])
    banded = features.select(
        "borrower_id", rb.alias("rating_band"), sb.alias("sentiment_band"), vb.alias("volume_band"), db.alias("dispute_band")
    )
    score = half_up_int(
        F.lit(WEIGHTS["rating"]) * F.col("rating_band")
        + F.lit(WEIGHTS["sentiment"]) * F.col("sentiment_band")
        + F.lit(WEIGHTS["volume"]) * F.col("volume_band")
        + F.lit(WEIGHTS["disputes"]) * F.col("dispute_band")
    )
    return banded.withColumn("sub_score", score)


def merchant_score(reviews: DataFrame, eligible: DataFrame, cuts: dict | None = None) -> DataFrame:
    """Review sub-score for each eligible (business, consenting) borrower;
    no reviews gives 0, not contributing."""
    released = reviews.join(eligible.select("borrower_id"), "borrower_id", "left_semi")
    scored = score_reviews(review_features(released), cuts)
    out = eligible.select("borrower_id").distinct().join(scored, "borrower_id", "left")
    return out.select(
        "borrower_id",
        F.col("rating_band").cast("int"),
        F.col("sentiment_band").cast("int"),
        F.col("volume_band").cast("int"),
        F.col("dispute_band").cast("int"),
        F.coalesce(F.col("sub_score"), F.lit(0)).cast("int").alias("sub_score"),
        F.col("sub_score").isNotNull().alias("contributing"),
    )


def merchant_calibration(reviews: DataFrame, approx: bool = False) -> DataFrame:
    """Cut points of the review scorecard from every review."""
    r = distinct_reviews(reviews)
    per_b = r.groupBy("borrower_id").agg(
        F.avg(F.coalesce(F.col("rating"), F.lit(0.0))).alias("mean_rating"),
        F.count(F.lit(1)).cast("double").alias("review_count"),
        F.count_if(has_text()).alias("_texts"),
        F.count_if(F.coalesce(_disputed_flag(), F.lit(False))).alias("_disputed"),
    ).select(
        "borrower_id",
        "mean_rating",
        "review_count",
        F.when(F.col("_texts") == 0, F.lit(0.0)).otherwise(F.col("_disputed") / F.col("_texts")).alias("dispute_ratio"),
    )
    long_b = _long(per_b, ("mean_rating", "review_count", "dispute_ratio"))
    sent = review_sentiment(r).where(F.col("_has_text")).select(F.lit("sentiment").alias("feature"), F.col("sentiment").alias("v"))
    pct = percentile_rows(long_b.unionByName(sent), approx).select(
        "feature", *PERCENTILE_NAMES, F.col("n").cast("long"), F.lit(None).cast("double").alias("value")
    )
    rate = r.where(has_text()).agg(F.avg(F.when(_disputed_flag(), 1.0).otherwise(0.0)).alias("v"))
    return pct.unionByName(rate.select(_summary_row("overall_dispute_rate", F.col("v"))))
