"""Consent state per borrower and data source, and the gates built on it.

The consent state is an order-insensitive reduction: the latest grant and
the latest revoke per (borrower, source), each as a ``(ts, event_id)``
maximum. A revoke counts only when it comes after the latest grant, which
is the same as the latest revoke overall being later than that grant. So
one partial aggregation gives the state, and the same reduction runs
unchanged on a stream.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.ranking import prefix_max

# The three data sources a borrower can consent to, spelled exactly.
SOURCES = ("ecommerce", "merchantRatings", "behaviour")
GRANTED = "CONSENT_GRANTED"
REVOKED = "CONSENT_REVOKED"
FETCHED = "DATA_FETCHED"


def _as_of_filter(events: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return events
    if isinstance(as_of, str):
        as_of = F.lit(as_of).cast("timestamp")
    elif isinstance(as_of, _dt.datetime):
        as_of = F.lit(as_of)
    return events.where(F.col("ts") <= as_of)


def distinct_events(events: DataFrame) -> DataFrame:
    """A repeated ``event_id`` is one delivery of the same event."""
    return events.dropDuplicates(["event_id"])


def known_source() -> F.Column:
    return F.coalesce(F.col("source_id").isin(*SOURCES), F.lit(False))


def consent_reduce(events: DataFrame) -> DataFrame:
    """Latest grant and revoke per borrower and known source."""
    key = F.struct("ts", "event_id")
    return (
        events.where(known_source())
        .groupBy("borrower_id", "source_id")
        .agg(
            F.max(F.when(F.col("type") == GRANTED, key)).alias("last_grant"),
            F.max(F.when(F.col("type") == REVOKED, key)).alias("last_revoke"),
        )
    )


def state_columns(reduced: DataFrame) -> DataFrame:
    g, r = F.col("last_grant"), F.col("last_revoke")
    revoked_after = g.isNotNull() & r.isNotNull() & (r > g)
    return reduced.select(
        "borrower_id",
        "source_id",
        (g.isNotNull() & ~revoked_after).alias("consented"),
        g.getField("ts").alias("granted_at"),
        F.when(revoked_after, r.getField("ts")).alias("revoked_at"),
    )


def consent_state(events: DataFrame, as_of=None) -> DataFrame:
    """One row per borrower seen in the log and each of the three sources.

    Repeated deliveries of an event are copies, and both the borrower list
    and the latest grant and revoke are unchanged by copies, so no shuffle
    by event id is needed.
    """
    ev = _as_of_filter(events, as_of)
    borrowers = ev.select("borrower_id").distinct()
    grid = borrowers.select(
        "borrower_id", F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source_id")
    )
    st = state_columns(consent_reduce(ev))
    out = grid.join(st, on=["borrower_id", "source_id"], how="left")
    return out.select(
        "borrower_id",
        "source_id",
        F.coalesce(F.col("consented"), F.lit(False)).alias("consented"),
        "granted_at",
        "revoked_at",
    )


def rejected_events(events: DataFrame, as_of=None) -> DataFrame:
    """Events whose source is not one of the three, which change nothing."""
    return distinct_events(_as_of_filter(events, as_of)).where(~known_source())


def consented_borrowers(events: DataFrame, source: str, as_of=None) -> DataFrame:
    """Borrowers with active consent for ``source`` at ``as_of``."""
    st = consent_state(events, as_of)
    return st.where((F.col("source_id") == source) & F.col("consented")).select("borrower_id", "granted_at")


def revoked_consents(events: DataFrame, as_of=None) -> DataFrame:
    """Borrowers and sources whose consent was given and withdrawn."""
    st = consent_state(events, as_of)
    return st.where(~F.col("consented") & F.col("revoked_at").isNotNull()).select("borrower_id", "source_id", "revoked_at")


def without_revoked(data: DataFrame, revoked: DataFrame, source: str) -> DataFrame:
    """``data`` without rows of borrowers who withdrew consent for ``source``."""
    return data.join(revoked.where(F.col("source_id") == source).select("borrower_id"), "borrower_id", "left_anti").select(*data.columns)


def clear_revoked(data: DataFrame, revoked: DataFrame, source: str, column: str) -> DataFrame:
    """All of ``data``, with ``column`` null for borrowers who withdrew consent for ``source``."""
    gone = revoked.where(F.col("source_id") == source).select("borrower_id", F.lit(True).alias("_gone"))
    marked = data.join(gone, "borrower_id", "left")
    return marked.withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).select(*data.columns)


def erasure_receipts(revoked: DataFrame, held: dict[str, DataFrame]) -> DataFrame:
    """``revoked`` with ``erased``, the rows that ``held`` has of the borrower under the source."""
    counts = None
    for source, rows in held.items():
        own = rows.groupBy("borrower_id").agg(F.count("*").alias("erased")).withColumn("source_id", F.lit(source))
        counts = own if counts is None else counts.unionByName(own)
    joined = revoked.join(counts, ["borrower_id", "source_id"], "left")
    return joined.select("borrower_id", "source_id", "revoked_at", F.coalesce("erased", F.lit(0)).alias("erased"))


def fetch_events(gated: DataFrame, source: str, as_of=None) -> DataFrame:
    """One DATA_FETCHED audit event per released borrower, with the consent
    state it was released under."""
    ts = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return gated.select(
        "borrower_id",
        F.lit(source).alias("source_id"),
        F.lit(FETCHED).alias("type"),
        ts.alias("ts"),
        F.lit(True).alias("consented"),
        F.col("granted_at").alias("consent_granted_at"),
    )


def consent_gate(data: DataFrame, events: DataFrame, source: str, as_of=None, extra_borrowers: DataFrame | None = None):
    """Rows of ``data`` whose borrower consents to ``source``; returns the
    released rows and the fetch events to append to the consent log."""
    ok = consented_borrowers(events, source, as_of)
    if extra_borrowers is not None:
        ok = ok.join(extra_borrowers.select("borrower_id").distinct(), "borrower_id", "left_semi")
    released = data.join(ok.select("borrower_id"), on="borrower_id", how="left_semi")
    log = fetch_events(ok, source, as_of)
    return released, log


def fetches_without_consent(events: DataFrame) -> DataFrame:
    """DATA_FETCHED events made without active consent at that moment.

    The state before each event is a running maximum over the events of the
    same borrower and source, in ``(ts, event_id)`` order, excluding the
    event itself; the skew-safe prefix maximum keeps a very active borrower
    from landing in one task.
    """
    ev = distinct_events(events)
    key = F.struct("ts", "event_id")
    known = ev.where(known_source()).select("event_id", "ts", "borrower_id", "source_id", "type")
    with_state = prefix_max(
        known,
        ["borrower_id", "source_id"],
        ["ts", "event_id"],
        {
            "g": F.when(F.col("type") == GRANTED, key),
            "r": F.when(F.col("type") == REVOKED, key),
        },
    ).where(F.col("type") == FETCHED)
    g, r = F.col("g"), F.col("r")
    active = g.isNotNull() & ~(r.isNotNull() & (r > g))
    known_out = with_state.where(~active).select(
        "event_id",
        "ts",
        "borrower_id",
        "source_id",
        F.when(g.isNotNull(), F.lit("revoked")).otherwise(F.lit("never_granted")).alias("reason"),
    )
    unknown_out = ev.where(~known_source() & (F.col("type") == FETCHED)).select(
        "event_id", "ts", "borrower_id", "source_id", F.lit("unknown_source").alias("reason")
    )
    return known_out.unionByName(unknown_out)
