"""Language of web pages from several kinds of evidence.

Bayes' rule adds, for every language, the likelihood of the page's text, of
the language that its markup declares and of its address suffix to the log
prior of its host. Host priors are language counts smoothed towards the
registered domain, and those towards all pages, so a host with few pages
leans on what is known above it.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.llm.grams import grams
from thinfile.llm.text import Block, flat_map_texts, map_texts, mix, ragged
from thinfile.session import ensure_checkpoint_dir

#: Counters of each language's text model.
BUCKETS = 1 << 16
#: Weight of one symbol sequence; neighbouring ones overlap and are not independent.
TEXT_WEIGHT = 1 / 3
#: Pages that a smaller group's parent counts for.
PARENT_PAGES = 5.0
#: Like browsers, takes a comment or script that nothing closes to reach to the end of the page.
MARKUP = re.compile(rb"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>|&#?\w+;")


def bucket(found: np.ndarray) -> np.ndarray:
    return (mix(found.astype(np.uint64) + np.uint64(1)) >> np.uint64(48)).astype(np.int64)


def visible(block: Block) -> Block:
    """Page texts without markup, in lower case."""
    data = block.data.tobytes()
    return Block.of([b" ".join(MARKUP.sub(b" ", data[a:b]).split()).decode(errors="replace") for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]).lowered()


def text_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of labelled texts and the log probability of each bucket in each."""

    def tally(block: Block, lang: np.ndarray) -> dict[str, object]:
        found, doc = grams(block.lowered())
        names, number = np.unique(lang.astype(str), return_inverse=True)
        cell, n = np.unique(number[doc] * BUCKETS + bucket(found), return_counts=True)
        return {"lang": names[cell // BUCKETS].tolist(), "bucket": cell % BUCKETS, "n": n}

    counts = flat_map_texts(docs.where("lang is not null"), "text", ["lang"], "lang string, bucket int, n long", tally, size=8 << 20).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs, number = np.unique(counts["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    table = np.full((len(langs), BUCKETS), 0.1)
    table[number, counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return langs.tolist(), np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(pages: DataFrame, labelled: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``lang``, its ``probability``, and the evidence: ``text_lang``, ``declared_lang``, ``suffix``, ``host``.

    ``labelled`` has ``text`` and ``lang``. A page without text, address or
    declaration is judged by what is left; ``text_lang`` is then null. Without
    labelled texts ``lang`` is null.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    langs, logs = text_models(labelled)
    if not langs:
        return pages.select("page_id", *[F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared_lang", "string"), ("suffix", "string"), ("host", "string"))])
    table = spark.sparkContext.broadcast(logs)

    def likelihoods(block: Block) -> dict[str, object]:
        found, doc = grams(visible(block))
        sums = np.stack([np.bincount(doc, row[bucket(found)], len(block)) for row in table.value], axis=1) * TEXT_WEIGHT
        sums -= sums.max(axis=1, keepdims=True)
        words = np.bincount(doc, minlength=len(block)) > 4
        return {"text_log": ragged(np.where(words[:, None], sums, 0).ravel(), np.full(len(block), len(langs))), "best": np.where(words, sums.argmax(axis=1), -1)}

    address, page = F.col(f"`{url}`"), F.col(f"`{html}`")
    host = F.nullif(F.lower(F.regexp_extract(address, r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract(page, r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]{2,3})""", 1)), F.lit(""))
    source = pages.select("page_id", host.alias("host"), declared.alias("declared_lang"), page.alias("__html"))
    rows = map_texts(source, "__html", "text_log array<double>, best int", likelihoods, keep=["page_id", "host", "declared_lang"]).checkpoint()
    rows = rows.withColumns({"suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})

    counts = F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(len(langs))])
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    smooth = lambda own, parent: F.transform(own, lambda n, i: (n + PARENT_PAGES * F.get(parent, i)) / (total(own) + PARENT_PAGES))
    overall = np.array(rows.agg(counts).first()[0]) + 1.0
    overall = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])

    def level(key: str, name: str) -> DataFrame:
        return rows.where(F.col(key).isNotNull()).groupBy(key).agg(counts.alias(name))

    for key in ("host", "domain", "suffix", "declared_lang"):
        rows = rows.join(level(key, f"by_{key}"), key, "left")
    none = F.array_repeat(F.lit(0.0), len(langs))
    group = lambda key: F.coalesce(f"by_{key}", none)
    prior = smooth(group("host"), smooth(group("domain"), overall))
    # what a suffix or a declaration says beyond the share of the language in all pages
    lift: dict[str, Column] = {key: F.zip_with(smooth(group(key), overall), overall, lambda a, b: F.ln(a / b)) for key in ("suffix", "declared_lang")}
    rows = rows.withColumns({"prior": prior, "suffix_log": lift["suffix"], "declared_log": lift["declared_lang"]})
    logs_ = F.transform("text_log", lambda x, i: x + F.ln(F.get("prior", i)) + F.get("suffix_log", i) + F.get("declared_log", i))
    rows = rows.withColumn("log", logs_).withColumn("top", F.array_max("log"))
    names = F.array(*map(F.lit, langs))
    return rows.select(
        "page_id",
        F.get(names, F.array_position("log", F.col("top")).cast("int") - 1).alias("lang"),
        (1 / total(F.transform("log", lambda x: F.exp(x - F.col("top"))))).alias("probability"),
        F.get(names, F.when(F.col("best") >= 0, F.col("best"))).alias("text_lang"),
        "declared_lang",
        "suffix",
        "host",
    )
