from __future__ import annotations

import datetime as dt
from thinfile.operators import identity as ID

SIG = "struct<rating:double,value:string,detail:string,source:string>"


def test_kyc_check_points(spark):
    ts = dt.datetime(2025, 6, 1)
    rows = [
        (1, ts, "a", "aadhaar", "1234 5678 9012", " Asha K ", dt.date(1990, 1, 1), True, "d1", None),
        (2, ts, "a", "PAN", "abcde1234f", "A", dt.date(2010, 1, 1), False, "d1", None),
        (3, ts, "a", "ration_card", "X", "Asha", dt.date(1990, 1, 1), True, "d1", None),
    ]
    schema = (
        "attempt_id long, ts timestamp, borrower_id string, document_type string, document_number string, name string, "
        "dob date, has_selfie boolean, device string, pan string"
    )
    # made-up identity documents for the test
    got = {r.attempt_id: r for r in ID.kyc_checks(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].score == 100 and got[1].verified
    assert got[2].number_ok and not got[2].name_ok and not got[2].age_ok and got[2].score == 40 and not got[2].verified
    assert not got[3].known_type and got[3].score == 0
