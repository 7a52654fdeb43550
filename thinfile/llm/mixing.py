"""Mix sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is repeated whole first; the rest of
its target is filled by Efraimidis-Spirakis sampling: every document draws the
key ``u ** (1 / quality)``, and documents are taken from the largest key down
until their running word count reaches the budget. The draw is a hash of the
document, so reruns and restarted tasks agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thinfile.llm.text import WORD_BYTES, Block, byte_set, map_texts
from thinfile.session import ensure_checkpoint_dir

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
LEAST_QUALITY = 0.05
#: Ranges of keys whose running sums are made apart, so that no source is one task.
KEY_RANGES = 4096
#: Sources whose limits, five numbers and a name each, are sent to every task.
SENT_SOURCES = 100_000
SIGNS = byte_set(bytes(b for b in range(128) if not chr(b).isalpha()))


def measure(block: Block) -> dict[str, np.ndarray]:
    """Words of each text, and its quality weight: the share of its word bytes
    that are letters, ``LEAST_QUALITY`` at least."""
    sizes = block.sums(WORD_BYTES[block.data])
    signs = block.sums((SIGNS & WORD_BYTES)[block.data])
    return {"size": block.spans(WORD_BYTES).counts, "__quality": np.maximum(LEAST_QUALITY, 1 - signs / np.maximum(sizes, 1))}


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``target`` words for each row of ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all words by weight. No target exceeds ``most``
    times its source; what is above goes to the others by weight. The windows
    run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weigh = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weigh).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # sources reach their caps in the order of cap per weight
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"total": F.sum("source_size").over(everything) * F.lit(float(share)), "all_weight": F.sum("weight").over(everything), "cap_before": F.coalesce(F.sum("cap").over(order), F.lit(0.0)), "weight_before": F.coalesce(F.sum("weight").over(order), F.lit(0.0))})
    rows = rows.withColumn("level", (F.col("total") - F.col("cap_before")) / (F.col("all_weight") - F.col("weight_before")))
    rows = rows.withColumn("open_level", F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("weight_before").alias("at"), "level"))).over(everything)["level"])
    return rows.select("source", "source_size", F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", keep: list[str] | None = None, seed: int = 17) -> DataFrame:
    """Adds ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (words the mix takes, repeats counted).

    Null texts have size 0 and are taken with the whole epochs of their
    source only; documents without a source form a source of their own. Rows
    that repeat another row's id and text share its draw and are taken or left
    together.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    new = ["size", "source_size", "target", "copies", "taken"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    unit = (F.pmod(F.xxhash64(F.lit(seed), f"`{doc_id}`", f"`{text}`"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    marked = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("__source"), unit.alias("__unit"), F.col(f"`{text}`").alias("__body"))
    sized = map_texts(marked, "__body", "size long, __quality double", measure, keep=[*kept, "__source", "__unit"])
    # a power of all keys keeps their order, and this one spreads them over the ranges at any quality
    sized = sized.withColumn("__key", F.pow("__unit", LEAST_QUALITY / F.col("__quality"))).drop("__unit", "__quality")
    table = sized.select(F.col("__source").alias("source"), F.col("__key").alias("key"), "size")
    draws = table.groupBy("source", "key").agg(F.sum("size").alias("size")).withColumn("range", F.floor(F.col("key") * KEY_RANGES)).checkpoint()
    targets = source_targets(draws.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint()
    ranges = draws.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.withColumn("above", F.sum("range_size").over(Window.partitionBy("source").orderBy(F.desc("range"))) - F.col("range_size"))
    # the range in which the running sum reaches the budget is the only one to look into
    cut = ranges.join(targets, ranges["source"].eqNullSafe(targets["source"])).where((F.col("above") <= F.col("budget")) & (F.col("above") + F.col("range_size") > F.col("budget")))
    cut = cut.select(ranges["source"].alias("s"), F.col("range").alias("r"), "above", "budget")
    inside = draws.join(cut, draws["source"].eqNullSafe(cut["s"]) & (draws["range"] == cut["r"]))
    running = F.sum("size").over(Window.partitionBy("source").orderBy(F.desc("key"))) + F.col("above")
    # a document belongs to the mix if at least half of it fits
    first_out = inside.withColumn("fits", running - F.col("size") / 2 <= F.col("budget")).groupBy("source").agg(F.min(F.when(F.col("fits"), F.col("key"))).alias("lowest"), F.max("r").alias("r"))
    limits = targets.join(first_out.withColumnRenamed("source", "s"), targets["source"].eqNullSafe(F.col("s")), "left").select("source", "source_size", "target", "epochs", F.coalesce("lowest", (F.col("r") + 1) / KEY_RANGES, F.when(F.col("budget") > 0, 0.0).otherwise(2.0)).alias("least_key")).checkpoint()
    # with few sources the texts stay where they are; otherwise they are shuffled by source
    limits = F.broadcast(limits) if limits.count() <= SENT_SOURCES else limits
    joined = sized.join(limits, sized["__source"].eqNullSafe(limits["source"]))
    copies = (limits["epochs"] + (F.col("__key") >= limits["least_key"]).cast("long")).cast("long")
    return joined.select(*[sized[f"`{c}`"] for c in kept], "size", limits["source_size"], "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))
