from __future__ import annotations

import pytest

from thinfile.operators import requests as RQ
from thinfile.plans import applications as AP
from thinfile.plans import behaviour as B
from thinfile.plans import credit as CR
from thinfile.sources.tables import Tables

JOBS = [
    B.training_set,
    B.default_rate_by_stability,
    AP.consent_state,
    AP.fetches_without_consent,
    AP.ecommerce_score,
    AP.merchant_score,
    AP.rating_trend,
    AP.fraud_risk,
    AP.transaction_window_flags,
    AP.kyc_status,
    AP.identity_devices,
    CR.credit_feature_build,
    CR.target_encode_oof,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_have_no_row_udfs_or_cartesian_joins(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_history_scan_prunes_columns_and_broadcasts_loans(spark, sf):
    df = B.point_in_time_history(spark, sf)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "operation" not in df._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_first_submits_are_not_always_sent_to_every_task(spark, sf):
    requests = Tables(spark, sf).loan_requests
    assert "strategy=broadcast" not in RQ.classify_writes(requests)._jdf.queryExecution().analyzed().toString()
