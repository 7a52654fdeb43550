from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_compare import assert_same_rows, duck_query, read_sql
from thinfile.operators import ledger as L
from thinfile.plans import behaviour as B


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_training_set_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = B.training_set(spark, d).toPandas()
    want = duck_query(read_sql(B.__file__, "behaviour_training_set.sql"), d)
    assert_same_rows(got, want, ["loan_id"], rel=1e-7, abs_=1e-6)


LEDGER_SCHEMA = (
    "txn_id long, account_id long, date date, type string, operation string, amount double, "
    "balance double, k_symbol string"
)
LOANS_SCHEMA = "loan_id long, account_id long, date int, amount double, duration int, payments double, status string"


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _loans(spark, rows):
    return spark.createDataFrame(rows, LOANS_SCHEMA)


def test_cutoff_inclusive_and_later_rows_ignored(spark):
    d = dt.date
    rows = [
        (1, 7, d(2006, 7, 1), "PRIJEM", None, 3000.0, 3000.0, ""),
        (2, 7, d(2006, 7, 15), "VYDAJ", None, 100.0, 2900.0, "SANKC. UROK"),
        (3, 7, d(2006, 8, 3), "PRIJEM", None, 3100.0, 6000.0, None),
        (3, 7, d(2006, 8, 3), "PRIJEM", None, 3100.0, 6000.0, None),
        (4, 7, d(2006, 8, 20), "VYBER", None, 7000.0, -1000.0, ""),
        (5, 7, d(2006, 9, 1), "PRIJEM", None, 99999.0, 98999.0, ""),
    ]
    loans = _loans(spark, [(100, 7, 60820, 1.0, 12, 1.0, "B"), (101, 8, 60820, 1.0, 12, 1.0, "A")])
    feats = L.behaviour_training_set(_ledger(spark, rows), loans).collect()
    assert len(feats) == 1
    r = feats[0].asDict()
    assert r["loan_id"] == 100 and r["label"] == 1 and r["n_txns"] == 4
    assert r["payment_discipline"] == 100 - 15 - 5
    assert r["savings_ratio"] == pytest.approx(-4000.0 / 6100.0)
    # salary median of 3000 and 3100 is 3050; both within 20%
    assert r["salary_regularity"] == 1.0
    assert r["monthly_income"] == pytest.approx(3050.0)
    more = rows + [(6, 7, d(2006, 8, 21), "PRIJEM", None, 5.0, 0.0, "")]
    again = L.behaviour_training_set(_ledger(spark, more), loans).collect()[0].asDict()
    assert again == r


def test_empty_and_single_histories_take_defaults(spark):
    d = dt.date
    rows = [(1, 9, d(2006, 7, 1), "PRIJEM", None, 500.0, 500.0, "")]
    loans = _loans(spark, [(200, 9, 60801, 1.0, 12, 1.0, "C"), (201, 10, 60801, 1.0, 12, 1.0, "C")])
    spine = L.loan_spine(loans)
    f = {r["loan_id"]: r for r in L.ledger_features(L.point_in_time_history(_ledger(spark, rows), spine), spine).collect()}
    one, empty = f[200], f[201]
    assert one["cash_flow_stability"] == 1.0 and one["balance_trend"] == 0.0
    assert one["monthly_income"] == 500.0 and one["savings_ratio"] == 0.0
    assert empty["cash_flow_stability"] == 0.0 and empty["income_expense_ratio"] == 1.0
    assert empty["payment_discipline"] == 100.0 and empty["monthly_income"] == 0.0


def test_yymmdd_parsing(spark):
    df = spark.createDataFrame([(60715,), (991231,), (10229,), (80230,)], "d int")
    from thinfile.functions.columns import yymmdd_to_date

    got = [r[0] for r in df.select(yymmdd_to_date(F.col("d"))).collect()]
    assert got == [dt.date(2006, 7, 15), dt.date(1999, 12, 31), None, None]
