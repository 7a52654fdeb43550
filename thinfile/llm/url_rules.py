"""Block and allow addresses by listed sites and by mined token combinations.

Sites listed by an editor decide first; the longest fitting entry wins. The
other addresses are judged by association rules: FP-growth finds combinations
of address tokens that enough labelled unwanted pages share, and those that
few other pages have block. Each rule is filed under one of its tokens, so
an address meets only the rules it has a token for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.session import ensure_checkpoint_dir

#: Least share of unwanted pages among the labelled pages that a rule fits.
MIN_CONFIDENCE = 0.8
#: Unwanted pages that a rule needs, however many pages are labelled.
MIN_PAGES = 20


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed(host: Column, path: Column, sites: Sequence[tuple[str, str]]) -> Column:
    """The longest entry that fits, as a struct of ``rule`` and ``verdict``, or null.

    An entry is a host with a path, like ``example.com/de/``. It fits its host
    and all subdomains when the path starts with the entry's path.
    """
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(sites, key=lambda s: len(s[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fit = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fit)
    return fit


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: every label of the host, its suffix marked, and words of the path."""
    labels = F.filter(F.split(host, r"\."), lambda t: t != "")
    last = F.element_at(F.split(host, r"\."), -1)
    marked = F.transform(labels, lambda t: F.concat(F.when(t == last, F.lit("suffix=")).otherwise(F.lit("host=")), t))
    words = F.filter(F.split(path, r"[^\p{L}\p{N}]+"), lambda t: (t != "") & ~t.rlike("^[0-9]+$"))
    return F.array_distinct(F.concat(marked, F.transform(words, lambda t: F.concat(F.lit("path="), F.lower(t)))))


def mine_rules(labelled: DataFrame, min_confidence: float = MIN_CONFIDENCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Token sets that mean an unwanted page: ``tokens``, ``confidence``, and ``n``, the unwanted pages that have them.

    ``labelled`` has ``tokens`` and boolean ``unwanted``; rows with a null are
    not used. A rule that contains a shorter rule adds nothing and is dropped.
    """
    pages = labelled.where("tokens is not null and unwanted is not null").select("tokens", "unwanted", F.monotonically_increasing_id().alias("id")).checkpoint()
    counts = pages.select("unwanted", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("pages"), F.count_if("unwanted").alias("n"))
    counts = counts.where(F.col("n") >= min_pages).withColumn("confidence", F.col("n") / F.col("pages")).checkpoint()
    alone = counts.where(F.col("confidence") >= min_confidence).select(F.array("token").alias("tokens"), "confidence", "n")
    # only tokens that are no rule by themselves can make a longer one
    rest = counts.where(F.col("confidence") < min_confidence).select("token", "pages")
    items = pages.where("unwanted").select("id", F.explode("tokens").alias("token")).join(rest, "token").groupBy("id").agg(F.collect_list("token").alias("items")).where(F.size("items") > 1).checkpoint()
    # half a page less, so that rounding does not ask for one more
    support = min(1.0, (min_pages - 0.5) / max(1, items.count()))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(items).freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= min_pages))
    sets = sets.select(F.array_sort("items").alias("needed"), F.col("freq").alias("n")).checkpoint()
    # other pages meet a set by its rarest token
    index = sets.select("needed", F.explode("needed").alias("token")).join(rest, "token").groupBy("needed").agg(F.min_by("token", F.struct("pages", "token")).alias("token"))
    others = pages.where("not unwanted").groupBy("tokens").agg(F.count("*").alias("times"))
    others = others.select("tokens", "times", F.explode("tokens").alias("token")).join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    others = others.groupBy("needed").agg(F.sum("times").alias("others"))
    longer = sets.join(others, "needed", "left").select(F.col("needed").alias("tokens"), (F.col("n") / (F.col("n") + F.coalesce("others", F.lit(0)))).alias("confidence"), "n")
    rules = alone.union(longer.where(F.col("confidence") >= min_confidence)).checkpoint()
    wider = rules.select(F.col("tokens").alias("t"), F.explode("tokens").alias("token")).alias("w")
    shorter = rules.select(F.col("tokens").alias("s"), F.element_at("tokens", 1).alias("token"))
    covered = wider.join(shorter, "token").where((F.size("s") < F.size("t")) & (F.size(F.array_except("s", "t")) == 0)).select(F.col("t").alias("tokens")).distinct()
    return rules.join(covered, "tokens", "left_anti")


def judge(pages: DataFrame, labelled: DataFrame, sites: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the listed entry, else null), ``verdict`` and ``matched``, the mined rule's tokens.

    ``labelled`` has ``url`` and ``unwanted``. Null addresses have no tokens and
    are allowed; repeated rows are judged alike.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    rules = mine_rules(labelled.select(tokens(host, path).alias("tokens"), "unwanted"))
    host, path = split_url(F.col(f"`{url}`"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.select("*", listed(F.col("host"), F.col("path"), sites).alias("fit"), tokens(F.col("host"), F.col("path")).alias("tokens"))
    index = rules.select(F.element_at("tokens", 1).alias("token"), F.col("tokens").alias("needed"))
    open_ = rows.where("fit is null").select("tokens").distinct()
    hits = open_.select("tokens", F.explode("tokens").alias("token")).join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    hits = hits.groupBy("tokens").agg(F.min("needed").alias("matched"))
    joined = rows.join(hits, "tokens", "left")
    matched = F.when(F.col("fit").isNull(), F.col("matched"))
    verdict = F.coalesce(F.col("fit")["verdict"], F.when(matched.isNotNull(), "block").otherwise("allow"))
    return joined.select("page_id", "host", "path", F.col("fit")["rule"].alias("rule"), verdict.alias("verdict"), matched.alias("matched"))
