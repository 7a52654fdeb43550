"""Typed access to the input tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers
select columns by name so the scan reads only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ledger_txns",
    "loan_book",
    "applicants",
    "bureau_loans",
    "bureau_months",
    "prior_apps",
    "shop_orders",
    "merchant_reviews",
    "consent_log",
    "kyc_attempts",
    "loan_requests",
    "pay_events",
    "application_documents",
    "bureau_registry",
    "borrower_inputs",
)


_VIEWS: dict[str, tuple[str, dict[str, str]]] = {}


def register_view(alias: str, base: str, overrides: dict[str, str]) -> str:
    """Name a folder that reads ``overrides`` from their own paths and every
    other table from ``base``; returns the alias to pass to jobs."""
    _VIEWS[alias] = (base, dict(overrides))
    return alias


def table_location(folder: str, name: str) -> str:
    if folder in _VIEWS:
        base, over = _VIEWS[folder]
        return over.get(name) or table_location(base, name)
    return f"{folder.rstrip('/')}/{name}.parquet"


def data_paths(folder: str) -> list[str]:
    """Where the files of a folder, or of a view on one, lie."""
    if folder not in _VIEWS:
        return [folder]
    base, over = _VIEWS[folder]
    return [*data_paths(base), *over.values()]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(folder, name))


class Tables:
    """Lazy handle on the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        from thinfile.session import configure, ensure_checkpoint_dir

        self.spark = configure(spark)
        ensure_checkpoint_dir(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
