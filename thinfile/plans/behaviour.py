"""Jobs over the bank ledger and loan book.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; jobs that persist a table write it under
``out_dir`` (default: a fresh folder below the session's checkpoint
folder) and return the table as read back, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thinfile.operators import ledger as L
from thinfile.session import job_output_dir, materialised, table_path, write_table
from thinfile.sources.tables import Tables


def _features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    spine = L.loan_spine(t.loan_book)
    return L.ledger_features(L.point_in_time_history(t.ledger_txns, spine), spine)


def loan_book_typed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed loan table with parsed dates and status flags, written with a
    fixed schema."""
    typed = L.typed_loans(Tables(spark, folder).loan_book)
    path = table_path(job_output_dir(spark, "loan_book_typed", out_dir), "loans")
    write_table(typed, path)
    return spark.read.schema(typed.schema).parquet(path)


def point_in_time_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.point_in_time_history(t.ledger_txns, L.loan_spine(t.loan_book))


def cash_flow_stability(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "cash_flow_stability")


def balance_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "balance_trend")


def income_expense_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "income_expense_ratio")


def spending_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "spending_volatility")


def payment_discipline(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "penalties", "negative_rows", "payment_discipline")


def inferred_salary(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "inferred_salary", "salary_like")


def salary_regularity(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "salary_regularity")


def income_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "income_consistency")


def monthly_income(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "monthly_income")


def savings_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "savings_ratio")


def financial_stability_index(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("loan_id", "financial_stability_index")


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.behaviour_training_set(t.ledger_txns, t.loan_book)


def behaviour_training_set(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The point-in-time training set, written as a table and read back."""
    ts = training_set(spark, folder)
    path = table_path(job_output_dir(spark, "behaviour_training_set", out_dir), "training_set")
    write_table(ts, path)
    return spark.read.schema(ts.schema).parquet(path)


def default_rate_by_stability(spark: SparkSession, folder: str) -> DataFrame:
    return L.default_rate_by_stability(training_set(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training set for model fitting, materialised once per session and
    folder (checkpoint) so the fits downstream do not recompute the ledger
    join."""
    return materialised(spark, ("behaviour_training_rows", folder), lambda: training_set(spark, folder))


