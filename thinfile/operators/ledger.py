"""Bank-ledger behaviour features, computed as of each loan's start date.

The history of a loan is its account's ledger rows dated on or before the
loan date. Everything else is aggregation over that history: once per
(loan, calendar month) and once per loan, with map-side partial
aggregation, so a hot account never lands whole in one task. The salary
median uses the skew-safe exact quantile from ``functions.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.columns import clip, day_number, yymmdd_to_date
from thinfile.functions.ranking import keyed_quantiles
from thinfile.session import broadcast_if_small

CREDIT_TYPE = "PRIJEM"
PENALTY_MARK = "SANKC"
SALARY_FLOOR = 2000.0
SALARY_BAND = (0.8, 1.2)

FEATURES = (
    "cash_flow_stability",
    "balance_trend",
    "income_expense_ratio",
    "spending_volatility",
    "payment_discipline",
    "salary_regularity",
    "income_consistency",
    "monthly_income",
    "savings_ratio",
    "financial_stability_index",
)

# Money is summed exactly in cents, so monthly totals do not depend on the
# order in which partial sums meet.
_CENTS = "decimal(20,2)"


def typed_loans(loan_book: DataFrame) -> DataFrame:
    """Loans with the unpadded ``YYMMDD`` date parsed and status flags."""
    status = F.col("status")
    return loan_book.select(
        "loan_id",
        "account_id",
        yymmdd_to_date(F.col("date")).alias("loan_date"),
        "amount",
        "duration",
        "payments",
        "status",
        F.when(status.isin("A", "B"), True).when(status.isin("C", "D"), False).alias("finished"),
        F.when(status.isin("B", "D"), True).when(status.isin("A", "C"), False).alias("defaulted"),
    )


def loan_spine(loan_book: DataFrame) -> DataFrame:
    """``loan_id, account_id, loan_date, label`` (1 for B or D, 0 for A or C)."""
    t = typed_loans(loan_book)
    return t.select(
        "loan_id",
        "account_id",
        "loan_date",
        F.when(F.col("defaulted"), 1).when(~F.col("defaulted"), 0).alias("label"),
    )


def point_in_time_history(ledger: DataFrame, spine: DataFrame) -> DataFrame:
    """Each loan's ledger rows dated on or before its loan date, inclusive.

    The loan side is broadcast when its size allows it, so the ledger is
    never shuffled by account (a collection account can hold a large share
    of all rows). Copies of a transaction (same ``txn_id``) give one row.
    """
    loans = spine.select("loan_id", "account_id", "loan_date")
    loans = broadcast_if_small(loans)
    joined = ledger.join(loans, on="account_id", how="inner").where(F.col("date") <= F.col("loan_date"))
    return joined.dropDuplicates(["loan_id", "txn_id"]).select(
        "loan_id",
        "loan_date",
        "txn_id",
        "account_id",
        "date",
        "type",
        "amount",
        "balance",
        "k_symbol",
    )


def _prepared(history: DataFrame) -> DataFrame:
    """History rows with ``is_credit`` (given, or a type of exactly PRIJEM)
    and the calendar month."""
    credit = (
        F.col("is_credit")
        if "is_credit" in history.columns
        else F.coalesce(F.col("type") == F.lit(CREDIT_TYPE), F.lit(False))
    )
    return history.select(
        "loan_id",
        "txn_id",
        "date",
        "amount",
        "balance",
        "k_symbol",
        credit.alias("is_credit"),
        F.trunc("date", "month").alias("month"),
    )


def salary_levels(h: DataFrame) -> DataFrame:
    """Per loan, the exact median ``inferred_salary`` of credits of at least
    2000 (loans without such credits are absent)."""
    big = h.where(F.col("is_credit") & (F.col("amount") >= F.lit(SALARY_FLOOR))).select("loan_id", "amount")
    med = keyed_quantiles(big, ["loan_id"], "amount", [0.5], ["inferred_salary"])
    return med.select("loan_id", "inferred_salary")


def ledger_features(history: DataFrame, spine: DataFrame) -> DataFrame:
    """All ten behaviour features per loan of ``spine``, plus the
    intermediate counts. Empty histories take each feature's default."""
    h = _prepared(history)
    cents = F.col("amount").cast(_CENTS)

    monthly = h.groupBy("loan_id", "month").agg(
        F.sum(F.when(F.col("is_credit"), cents).otherwise(F.lit(0).cast(_CENTS))).cast("double").alias("credit_total"),
        F.sum(F.when(~F.col("is_credit"), cents).otherwise(F.lit(0).cast(_CENTS))).cast("double").alias("debit_total"),
        F.count_if(F.col("is_credit")).alias("n_credit"),
        F.count_if(~F.col("is_credit")).alias("n_debit"),
    )
    net = F.col("credit_total") - F.col("debit_total")
    per_month = monthly.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(net).alias("net_mean"),
        F.stddev_samp(net).alias("net_sd"),
        F.avg(F.col("credit_total") / F.greatest(F.lit(1.0), F.col("debit_total"))).alias("ier"),
        F.stddev_samp(F.when(F.col("n_debit") > 0, F.col("debit_total"))).alias("spend_sd"),
        F.count_if(F.col("n_debit") > 0).alias("debit_months"),
        F.avg(F.when(F.col("n_credit") > 0, F.col("credit_total"))).alias("credit_month_mean"),
    )

    order_key = F.struct("date", "txn_id")
    per_row = h.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.regr_slope(F.col("balance"), day_number(F.col("date"))).alias("slope"),
        F.count_if(F.coalesce(F.col("k_symbol").contains(PENALTY_MARK), F.lit(False))).alias("penalties"),
        F.count_if(F.col("balance") < 0).alias("negative_rows"),
        F.min_by("balance", order_key).alias("first_balance"),
        F.max_by("balance", order_key).alias("last_balance"),
        F.sum(F.when(F.col("is_credit"), cents)).cast("double").alias("total_credit"),
    )

    salary = salary_levels(h)
    lo, hi = SALARY_BAND
    like = (
        h.where(F.col("is_credit"))
        .join(salary, on="loan_id", how="inner")
        .where(
            (F.col("inferred_salary") > 0)
            & (F.col("amount") >= F.lit(lo) * F.col("inferred_salary"))
            & (F.col("amount") <= F.lit(hi) * F.col("inferred_salary"))
        )
    )
    sal_stats = like.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("salary_like"),
        F.avg("amount").alias("salary_mean"),
        F.stddev_samp("amount").alias("salary_sd"),
        F.count_distinct("month").alias("salary_months"),
    )

    base = spine.select("loan_id", "account_id", "loan_date", "label")
    j = (
        base.join(per_row, "loan_id", "left")
        .join(per_month, "loan_id", "left")
        .join(salary, "loan_id", "left")
        .join(sal_stats, "loan_id", "left")
    )
    n = F.coalesce(F.col("n_txns"), F.lit(0))
    months = F.coalesce(F.col("months"), F.lit(0))
    s = F.coalesce(F.col("inferred_salary"), F.lit(0.0))
    like_n = F.coalesce(F.col("salary_like"), F.lit(0))

    cfs = (
        F.when(n == 0, F.lit(0.0))
        .when(months == 1, F.lit(1.0))
        .when(F.abs(F.col("net_mean")) > 1, F.col("net_sd") / F.abs(F.col("net_mean")))
        .otherwise(F.col("net_sd"))
    )
    trend = F.when(n < 2, F.lit(0.0)).otherwise(F.coalesce(F.col("slope"), F.lit(0.0)))
    ier = F.when(n == 0, F.lit(1.0)).otherwise(F.col("ier"))
    vol = F.when(F.coalesce(F.col("debit_months"), F.lit(0)) < 2, F.lit(0.0)).otherwise(F.col("spend_sd"))
    pen = F.coalesce(F.col("penalties"), F.lit(0))
    neg = F.coalesce(F.col("negative_rows"), F.lit(0))
    disc = (
        F.lit(100.0)
        - F.least(F.lit(50.0), F.lit(15.0) * pen)
        - F.least(F.lit(30.0), F.lit(5.0) * neg)
    )
    reg = F.when((s <= 0) | (months == 0), F.lit(0.0)).otherwise(
        F.coalesce(F.col("salary_months"), F.lit(0)) / months
    )
    cons = F.when(like_n < 2, F.lit(0.0)).otherwise(F.col("salary_sd") / F.col("salary_mean"))
    income = (
        F.when((s > 0) & (like_n > 0), F.col("salary_mean"))
        .when(s > 0, s)
        .otherwise(F.coalesce(F.col("credit_month_mean"), F.lit(0.0)))
    )
    tc = F.coalesce(F.col("total_credit"), F.lit(0.0))
    sav = F.when((n < 2) | (tc == 0), F.lit(0.0)).otherwise(
        clip((F.col("last_balance") - F.col("first_balance")) / tc, -1.0, 1.0)
    )
    out = j.select(
        "loan_id",
        "account_id",
        "loan_date",
        "label",
        n.cast("long").alias("n_txns"),
        cfs.cast("double").alias("cash_flow_stability"),
        trend.cast("double").alias("balance_trend"),
        ier.cast("double").alias("income_expense_ratio"),
        vol.cast("double").alias("spending_volatility"),
        disc.cast("double").alias("payment_discipline"),
        pen.cast("long").alias("penalties"),
        neg.cast("long").alias("negative_rows"),
        reg.cast("double").alias("salary_regularity"),
        cons.cast("double").alias("income_consistency"),
        income.cast("double").alias("monthly_income"),
        sav.cast("double").alias("savings_ratio"),
        s.cast("double").alias("inferred_salary"),
        like_n.cast("long").alias("salary_like"),
    )
    return out.withColumn("financial_stability_index", stability_index())


def stability_index(
    d="payment_discipline",
    c="cash_flow_stability",
    t="balance_trend",
    r="income_expense_ratio",
    v="spending_volatility",
    i="monthly_income",
    g="salary_regularity",
    k="income_consistency",
    s="savings_ratio",
):
    """Weighted 0-100 composite of the behaviour features (not rounded)."""

    def c100(x):
        return clip(x, 0.0, 100.0)

    D, C, T, R, V, I, G, K, S = (F.col(x) for x in (d, c, t, r, v, i, g, k, s))
    return (
        F.lit(0.25) * D
        + F.lit(0.15) * c100(F.lit(50.0) * (F.lit(2.0) - C))
        + F.lit(0.15) * c100(F.lit(50.0) * R)
        + F.lit(0.15) * F.lit(100.0) * G
        + F.lit(0.15) * F.lit(50.0) * (S + F.lit(1.0))
        + F.lit(0.05) * c100(F.lit(50.0) + T / F.lit(10.0))
        + F.lit(0.05) * c100(F.lit(100.0) * (F.lit(1.0) - V / F.greatest(F.lit(100.0), I)))
        + F.lit(0.05) * c100(F.lit(100.0) * (F.lit(1.0) - K))
    )


def behaviour_training_set(ledger: DataFrame, loan_book: DataFrame, min_txns: int = 3) -> DataFrame:
    """Ten features per loan as of its start date, with the default label;
    loans with fewer than ``min_txns`` history rows are left out."""
    spine = loan_spine(loan_book)
    feats = ledger_features(point_in_time_history(ledger, spine), spine)
    return feats.where(F.col("n_txns") >= min_txns).select(
        "loan_id", "account_id", "loan_date", "n_txns", *FEATURES, F.col("label").cast("int").alias("label")
    )


def default_rate_by_stability(training_set: DataFrame) -> DataFrame:
    """Default rate per 10-point band of the stability index."""
    band = clip(F.lit(10) * F.floor(F.col("financial_stability_index") / 10), 0, 90).cast("int")
    return (
        training_set.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("label") == 1).alias("defaults"),
            F.avg("financial_stability_index").alias("mean_index"),
        )
        .select(
            "band",
            "loans",
            "defaults",
            (F.col("defaults") / F.col("loans")).alias("default_rate"),
            "mean_index",
        )
    )
