"""Secrets in texts: known forms, and strings too random to be prose.

Three patterns find assignments, access keys and hexadecimal strings. Beyond
them, every long string without white space is a candidate: a window slides
over it and the Shannon entropy of the window's characters is kept up by the
counts of the one character that enters and the one that leaves. A candidate
whose most random window passes the threshold of its character class is a
secret unless the allow-list knows it. All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run shorter than this is dropped whole, so asking for the length in the pattern gives the same matches.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ASSIGN_CHARS = 12
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes from narrow to wide, with the bits per character that a window of random characters passes.
CLASSES = ((r"^[0-9]+$", 9.0), (r"^[0-9A-Fa-f-]+$", 3.0), (r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.6), (r"^[0-9A-Za-z+/_=-]+$", 3.8))
#: Random-looking strings that are no secrets: UUIDs, paths of several plain words, separators.
ALLOWED = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$|^/?([A-Za-z]+[/_-])+[A-Za-z]*[0-9]{0,4}$|^(.)\3+$"

SPAN = "array<struct<start:int,kind:int,end:int>>"


def occurrences(text: Column, pattern: str, found: Column, kind: int, passes) -> Column:
    """Code-point spans of the matches ``found`` of ``pattern`` that ``passes`` accepts."""

    def step(done, pair):
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(passes(pair["match"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda done: done["spans"])).otherwise(F.array().cast(SPAN))


def peak_entropy(word: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy in bits of ``window`` consecutive characters.

    With ``c`` occurrences of each character, the entropy of a full window is
    ``log2(window) - sum(c * log2(c)) / window``; the sum changes only by the
    entering and the leaving character.
    """
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    count = lambda held, char: F.length(held) - F.length(F.replace(held, char, F.lit("")))

    def step(state, char):
        held, left, new = state["held"], F.substring(state["held"], 1, 1), char
        full = F.length(held) == window
        out = count(held, left)
        total = state["total"] - F.when(full, term(out) - term(out - 1)).otherwise(0.0)
        rest = F.when(full, F.substring(held, 2, window)).otherwise(held)
        seen = count(rest, new)
        total = total + term(seen + 1) - term(seen)
        now = F.concat(rest, new)
        bits = F.when(F.length(now) == window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(now.alias("held"), total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(word, ""), start, step, lambda state: state["best"])


def is_random(word: Column) -> Column:
    least = F.lit(9.0)
    for pattern, bits in reversed(CLASSES):
        least = F.when(word.rlike(pattern), bits).otherwise(least)
    mixed = word.rlike("[0-9]") & word.rlike("[A-Za-z]")
    return F.when(mixed & ~word.rlike(ALLOWED), peak_entropy(word) >= least).otherwise(False)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``secrets``: spans of start, kind (place in ``KINDS``) and end in
    code points, ordered by start and kind.

    Null and empty texts have none. An entropy span is left out only where
    known forms cover all of it, so spans can overlap. Input columns of the
    same name are replaced.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    patterns = {"__assign": ASSIGN, "__access": ACCESS, "__hex": HEX, "__entropy": CANDIDATE}
    found = docs.drop("secrets").withColumns({c: F.regexp_extract_all(body, F.lit(p), F.lit(0)) for c, p in patterns.items()})
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= ASSIGN_CHARS
    always = lambda match: F.lit(True)
    spans = found.withColumns({
        "__known": F.concat(occurrences(body, ASSIGN, F.col("__assign"), 0, long_value), occurrences(body, ACCESS, F.col("__access"), 1, always), occurrences(body, HEX, F.col("__hex"), 2, always)),
        "__random": occurrences(body, CANDIDATE, F.col("__entropy"), 3, is_random),
    })
    known = F.array_sort("__known")
    # how far known spans reach without a gap from the start of a random one
    reach = lambda s: F.aggregate(known, s["start"], lambda at, k: F.when(k["start"] <= at, F.greatest(at, k["end"])).otherwise(at))
    new = F.filter("__random", lambda s: reach(s) < s["end"])
    return spans.withColumn("secrets", F.array_sort(F.concat("__known", new))).drop(*patterns, "__known", "__random")


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``, overlapping ones by a single mark; other texts are unchanged."""
    found = find_secrets(docs, text)
    body = F.col(f"`{text}`")

    def step(done, span):
        kept = F.concat(F.substr(body, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        more = F.when(span["start"] >= done["at"], kept).otherwise("")
        return F.struct(F.concat(done["text"], more).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate("secrets", start, step, lambda done: F.concat(done["text"], F.substr(body, done["at"] + 1, F.length(body))))
    clean = F.when(F.size("secrets") > 0, cut).otherwise(body)
    return found.withColumn(text, clean).select(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"])
