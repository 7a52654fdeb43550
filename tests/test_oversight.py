"""Gates, rings, trends, the policy's record, erasure and delimited files."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from thinfile.operators.rings import fraud_rings
from thinfile.plans import applications as AP
from thinfile.plans import oversight as O
from thinfile.sources.delimited import read_delimited
from thinfile.sources.tables import Tables


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_rings_follow_links_through_others(spark):
    # made-up tax ids and devices
    used = [("e", "d1", None), ("b", "d1", "abcde 1234f"), ("c", "d2", "ABCDE1234F"), ("c", "d2", "bad"), ("a", "d2", "bad"), ("x", "d3", "bad"), ("y", "d4", "QWERT1234Z"), ("z", "d4", "QWERT1234Z")]
    got = rows(fraud_rings(spark.createDataFrame(used, "borrower_id string, device string, pan string")))
    assert got == [(b, "a", 4, 2, 1) for b in "abce"] + [(b, "y", 2, 1, 1) for b in "yz"]


def test_rings_of_all_attempts_equal_a_search(spark, odd):
    attempts = Tables(spark, odd).kyc_attempts
    near: dict = {}
    for r in attempts.select("borrower_id", "device").distinct().collect():
        near.setdefault(("d", r.device), set()).add(r.borrower_id)
    pan = F.upper(F.regexp_replace("pan", r"\\s", ""))
    for r in attempts.select("borrower_id", pan.alias("pan")).where("pan rlike '^[A-Z]{5}[0-9]{4}[A-Z]$'").distinct().collect():
        near.setdefault(("p", r.pan), set()).add(r.borrower_id)
    ring = {b: b for users in near.values() for b in users}
    changed = True
    while changed:
        changed = False
        for users in near.values():
            least = min(ring[b] for b in users)
            for b in users:
                changed |= ring[b] != least
                ring[b] = least
    sizes = {r: sum(v == r for v in ring.values()) for r in set(ring.values())}
    assert {(r.borrower_id, r.ring_id, r.ring_size) for r in O.fraud_rings(spark, odd).collect()} == {(b, r, sizes[r]) for b, r in ring.items() if sizes[r] > 1}


def test_gates_cover_every_application(spark, sf, tmp_path):
    got = O.onboarding_gates(spark, sf, out_dir=str(tmp_path))
    assert got.count() == AP.upsert_applications(spark, sf).count()
    assert got.where("blocked_by is null and (identity <> 'verified' or not answers_valid or bureau = 'route_to_traditional')").count() == 0
    assert spark.read.parquet(f"{tmp_path}/counts").agg(F.sum("applications")).first()[0] == got.count()


def test_monthly_trend(spark):
    day = lambda m, d, h=0: dt.datetime(2025, m, d, h)
    apps = [("Approve", day(1, 2), day(1, 2, 6), 400), ("Reject", day(1, 3), day(1, 3, 2), 400), ("Review", day(1, 4), day(1, 9), None), ("Review", day(2, 4), day(2, 4), 900), ("Approve", day(2, 4), day(2, 5), 420)]
    got = O.monthly_trend(spark.createDataFrame(apps, "status string, submitted_at timestamp, updated_at timestamp, core_score int")).orderBy("month").collect()
    assert tuple(got[0]) == (dt.date(2025, 1, 1), 3, 1, 1, 33, 4.0, 400.0, None)
    assert tuple(got[1])[:7] == (dt.date(2025, 2, 1), 2, 1, 0, 50, 24.0, 660.0)
    # the bin of 400 to 419 empties; those of 420 and 900 fill up
    psi = (0.0001 - 1) * math.log(0.0001) + 2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert abs(got[1].psi - psi) < 1e-9


def test_tier_record(spark):
    scored = spark.createDataFrame([(760, 0), (710, 1), (705, 0), (500, 1)], "score int, target int")
    got = [tuple(r) for r in O.tier_record(scored).collect()]
    assert got == [("A+", "Approve", 1, 0, 0.0, 0.25, 0.0), ("A", "Approve", 2, 1, 0.5, 0.75, 1 / 3), ("B+", "Review", 0, 0, None, 0.75, 1 / 3), ("B", "Review", 0, 0, None, 0.75, 1 / 3), ("C", "Decline", 1, 1, 1.0, 1.0, 0.5)]


def test_erasure_keeps_the_rest_and_a_second_run_finds_nothing(spark, odd, tmp_path):
    t = Tables(spark, odd)
    first = O.erase_revoked_data(spark, odd, out_dir=str(tmp_path))
    erased = {r.source_id: r.n for r in first.groupBy("source_id").agg(F.sum("erased").alias("n")).collect()}
    for table, source in (("shop_orders", "ecommerce"), ("merchant_reviews", "merchantRatings")):
        assert spark.read.parquet(f"{tmp_path}/{table}.parquet").count() + erased.get(source, 0) == getattr(t, table).count()
    requests = spark.read.parquet(f"{tmp_path}/loan_requests.parquet")
    assert requests.count() == t.loan_requests.count()
    assert requests.where("bank_payload is not null").count() + erased.get("behaviour", 0) == t.loan_requests.where("bank_payload is not null").count()
    t.consent_log.write.parquet(f"{tmp_path}/consent_log.parquet")
    again = O.erase_revoked_data(spark, str(tmp_path), out_dir=str(tmp_path / "again"))
    assert rows(again) == rows(first.withColumn("erased", F.lit(0)))


def test_delimited_files_keep_texts_and_set_bad_records_aside(spark, tmp_path):
    lines = ["txn_id;account_id;date;type;operation;amount;balance;k_symbol", '1;7;2020-01-31;" a;""b""\n ";;0.1;-12345678901.25;""', "2;7;2020-01-31;x", "3;7;2020-01-31;x;y;1;2;z;more", "4;7;soon;x;y;1;2;z", "5;7;;x;y;1e3;;\\"]
    (tmp_path / "part.csv").write_text("\n".join(lines) + "\n")
    got = {r.txn_id: r for r in read_delimited(spark, str(tmp_path / "part.csv")).collect()}
    assert tuple(got[1]) == (1, 7, dt.date(2020, 1, 31), ' a;"b"\n ', None, 0.1, -12345678901.25, "", None)
    assert tuple(got[5]) == (5, 7, None, "x", "y", 1000.0, None, "\\", None)
    assert [got[i].record for i in (2, 3, 4)] == lines[2:5]
    loaded = O.load_delimited_ledger(spark, str(tmp_path / "part.csv"), out_dir=str(tmp_path / "out"))
    assert sorted(r.txn_id for r in loaded.collect()) == [1, 5]
    assert spark.read.parquet(str(tmp_path / "out" / "table=rejected")).count() == 3
