"""Identity checks: document scoring, verification status, device links,
masking, column encryption and the bureau gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.columns import sha256_hex

# Document number patterns, applied to the upper-cased number with all white
# space removed.
DOCUMENT_PATTERNS = {
    "aadhaar": "^[0-9]{12}$",
    "pan": "^[A-Z]{5}[0-9]{4}[A-Z]$",
    "voter_id": "^[A-Z]{3}[0-9]{7}$",
    "passport": "^[A-Z][0-9]{7}$",
    "driving_license": "^[A-Z]{2}[0-9]{13}$",
}
PAN_PATTERN = DOCUMENT_PATTERNS["pan"]
VERIFIED_FROM = 70
POINTS = {"type": 15, "number": 25, "name": 15, "age": 15, "selfie": 10, "cross": 20}


def strip_ws(c) -> F.Column:
    return F.regexp_replace(c, "\\s", "")


def trim_ws(c) -> F.Column:
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def normalised_number(c) -> F.Column:
    return F.upper(strip_ws(c))


def check_columns() -> dict[str, F.Column]:
    """The document-check flags and score as column expressions over an
    identity-check row, so the same rule runs on tables and streams."""
    t = F.lower(F.col("document_type"))
    known = F.coalesce(t.isin(*DOCUMENT_PATTERNS), F.lit(False))
    num = normalised_number(F.col("document_number"))
    pattern_ok = F.lit(False)
    for typ, pat in DOCUMENT_PATTERNS.items():
        pattern_ok = F.when(t == typ, F.coalesce(num.rlike(pat), F.lit(False))).otherwise(pattern_ok)
    name_len = F.length(trim_ws(F.col("name")))
    name_ok = F.coalesce(name_len.between(2, 100), F.lit(False))
    age_days = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("dob").cast("timestamp"))).cast("double") / F.lit(86_400_000_000.0)
    age = age_days / F.lit(365.25)
    age_ok = F.coalesce(F.col("dob").isNotNull() & (age >= 18) & (age <= 100), F.lit(False))
    number_ok = known & pattern_ok
    name_ok = known & name_ok
    age_ok = known & age_ok
    selfie = known & F.coalesce(F.col("has_selfie"), F.lit(False))
    p = POINTS
    score = (
        F.when(known, F.lit(p["type"])).otherwise(0)
        + F.when(number_ok, p["number"]).otherwise(0)
        + F.when(name_ok, p["name"]).otherwise(0)
        + F.when(age_ok, p["age"]).otherwise(0)
        + F.when(selfie, p["selfie"]).otherwise(0)
        + F.when(number_ok & name_ok & age_ok, p["cross"]).otherwise(0)
    ).cast("int")
    return {
        "known_type": known,
        "number_ok": number_ok,
        "name_ok": name_ok,
        "age_ok": age_ok,
        "score": score,
        "verified": score >= VERIFIED_FROM,
    }


def kyc_checks(attempts: DataFrame) -> DataFrame:
    cols = check_columns()
    return attempts.select("attempt_id", "borrower_id", *[c.alias(n) for n, c in cols.items()])


def kyc_status(attempts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Latest attempt per borrower decides; pending without attempts."""
    checked = attempts.join(kyc_checks(attempts).select("attempt_id", "score"), "attempt_id")
    latest = checked.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(
            F.struct("ts", "attempt_id", "document_type", "score", "document_number")
        ).alias("_l"),
    )
    everyone = borrowers.select("borrower_id").unionByName(attempts.select("borrower_id")).distinct()
    j = everyone.join(latest, "borrower_id", "left")
    verified = F.col("_l.score") >= VERIFIED_FROM
    status = F.when(F.col("_l").isNull(), "pending").when(verified, "verified").otherwise("failed")
    return j.select(
        "borrower_id",
        status.alias("status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("_l.document_type").alias("document_type"),
        F.col("_l.score").cast("int").alias("check_score"),
        F.when(verified, sha256_hex(normalised_number(F.col("_l.document_number")))).alias("number_hash"),
        F.col("_l.ts").alias("last_attempt_at"),
    )


def registrations(attempts: DataFrame) -> DataFrame:
    """Verified aadhaar checks: each registers its device to an identity."""
    ok = kyc_checks(attempts).where(F.col("verified")).select("attempt_id")
    reg = attempts.where(F.col("document_type") == "aadhaar").join(ok, "attempt_id", "left_semi")
    return reg.select("attempt_id", "ts", "borrower_id", "device", strip_ws(F.col("document_number")).alias("identity"))


def identity_devices(attempts: DataFrame, applications: DataFrame) -> DataFrame:
    reg = registrations(attempts)
    per_id = reg.groupBy("identity").agg(
        F.count_distinct("device").alias("device_count"),
        F.min(F.struct("ts", "attempt_id", "device")).alias("_first"),
    )
    strict = (
        reg.join(per_id.select("identity", F.col("_first.device").alias("_fd")), "identity")
        .groupBy("identity")
        .agg(F.count_if(F.col("device") != F.col("_fd")).alias("strict_rejections"))
    )
    mine = reg.groupBy("borrower_id").agg(F.max(F.struct("ts", "attempt_id", "identity")).alias("_m")).select(
        "borrower_id", F.col("_m.identity").alias("identity")
    )
    j = (
        applications.select("borrower_id")
        .join(mine, "borrower_id", "left")
        .join(per_id, "identity", "left")
        .join(strict, "identity", "left")
    )
    return j.select(
        "borrower_id",
        F.when(F.col("identity").isNotNull(), sha256_hex(F.col("identity"))).alias("identity_hash"),
        F.coalesce(F.col("device_count"), F.lit(1)).cast("long").alias("device_count"),
        F.col("_first.device").alias("first_device"),
        F.coalesce(F.col("strict_rejections"), F.lit(0)).cast("long").alias("strict_rejections"),
    )


def shared_device_borrowers(attempts: DataFrame, min_borrowers: int = 2) -> DataFrame:
    agg = attempts.groupBy("device").agg(
        F.count_distinct("borrower_id").alias("borrowers"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return agg.where(F.col("borrowers") >= min_borrowers)


def mask_identifiers(attempts: DataFrame) -> DataFrame:
    n = strip_ws(F.col("document_number"))
    ln = F.length(n)
    middle = F.expr("repeat('X', greatest(length(regexp_replace(document_number, '\\\\s', '')) - 4, 0))")
    masked = (
        F.when(n.isNull(), F.lit(None))
        .when((F.col("document_type") == "aadhaar") & (ln == 12), F.concat(F.lit("XXXX-XXXX-"), F.substring(n, -4, 4)))
        .when(ln > 4, F.concat(F.substring(n, 1, 2), middle, F.substring(n, -2, 2)))
        .otherwise(F.lit("XXXX"))
    )
    p = F.upper(strip_ws(F.col("pan")))
    pan_ok = F.coalesce(p.rlike(PAN_PATTERN), F.lit(False))
    audit = F.when(p.isNull() | (p == ""), F.lit("none")).otherwise(
        F.concat(F.substring(p, 1, 2), F.lit("***"), F.substring(p, -1, 1))
    )
    return attempts.select(
        "attempt_id",
        masked.alias("number_masked"),
        F.when(n.isNotNull(), sha256_hex(F.upper(n))).alias("number_hash"),
        audit.alias("pan_audit"),
        F.when(pan_ok, F.concat(F.substring(p, 1, 2), F.lit("XXXXXX"), F.substring(p, -2, 2))).alias("pan_masked"),
        F.when(pan_ok, sha256_hex(p)).alias("pan_hash"),
    )


PROTECTED = ("name", "document_number", "pan")


def protect_columns(df: DataFrame, secret: str, mode: str = "GCM", cols=PROTECTED, id_col: str = "attempt_id") -> DataFrame:
    """AES-256 encrypt ``cols`` with the SHA-256 digest of ``secret``; the
    plaintext columns are dropped. A keyed digest before each value tells a
    wrong key, which the padding of CBC mode alone does not."""
    key = F.unhex(F.sha2(F.lit(secret), 256))
    padding = "DEFAULT" if mode.upper() == "GCM" else "PKCS"
    out = [F.col(id_col)]
    for c in cols:
        out.append(
            F.when(F.col(c).isNull(), F.lit(None).cast("binary"))
            .otherwise(F.aes_encrypt(F.concat(_keyed_digest(F.col(c), secret), F.col(c)).cast("binary"), key, F.lit(mode.upper()), F.lit(padding)))
            .alias(f"{c}_enc")
        )
    return df.select(*out)


def restore_columns(df: DataFrame, secret: str, mode: str = "GCM", cols=PROTECTED, id_col: str = "attempt_id") -> DataFrame:
    """Inverse of ``protect_columns``; a wrong key gives NULL, not an error."""
    key = F.unhex(F.sha2(F.lit(secret), 256))
    padding = "DEFAULT" if mode.upper() == "GCM" else "PKCS"
    return df.select(
        F.col(id_col),
        *[_checked(F.try_aes_decrypt(F.col(f"{c}_enc"), key, F.lit(mode.upper()), F.lit(padding)).cast("string"), secret).alias(c) for c in cols],
    )


def _keyed_digest(value: F.Column, secret: str) -> F.Column:
    return F.sha2(F.concat(F.lit(secret), value), 256)


def _checked(plain: F.Column, secret: str) -> F.Column:
    value = F.substring(plain, 65, 2**31 - 1)
    return F.when(F.substring(plain, 1, 64) == _keyed_digest(value, secret), value)


def bureau_gate(apps: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Route by tax id: a malformed one is ``invalid_pan``; a known one with
    history goes to traditional lending; all else proceeds."""
    p = F.upper(strip_ws(F.col("pan")))
    a = apps.select("borrower_id", p.alias("pan_norm"))
    if registry is not None:
        reg = registry.select(F.upper(strip_ws(F.col("pan"))).alias("pan_norm"), F.col("has_history"))
        reg = reg.groupBy("pan_norm").agg(F.max("has_history").alias("has_history"))
        a = a.join(reg, "pan_norm", "left")
    else:
        a = a.withColumn("has_history", F.lit(None).cast("boolean"))
    ok = F.coalesce(F.col("pan_norm").rlike(PAN_PATTERN), F.lit(False))
    route = (
        F.when(~ok, "invalid_pan")
        .when(F.coalesce(F.col("has_history"), F.lit(False)), "route_to_traditional")
        .otherwise("proceed")
    )
    return a.select(
        "borrower_id",
        F.when(ok, F.col("pan_norm")).alias("pan"),
        ok.alias("pan_valid"),
        F.coalesce(F.col("has_history"), F.lit(False)).alias("has_history"),
        route.alias("route"),
    )
