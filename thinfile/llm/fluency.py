"""Text quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word from the one before it. Words and word pairs are
counted over all trusted text in a shuffle and joined with the counts of their
contexts. Those that make up at least a millionth of the text enter the tables
that go to the documents, so a table never has more than a million rows; what
the others were worth goes to the shorter context, so probabilities still add
up to one. Words outside the table are spelled by a second model of the same
kind, over sequences of three symbols. Documents are scored in one pass without
a shuffle. A document is kept when its perplexity is within what trusted text of
its language shows; that text is not part of what the models learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm.grams import GRAMS, SYMBOLS, grams
from thinfile.llm.text import WORD_BYTES, Block, flat_map_texts, map_texts
from thinfile.session import ensure_checkpoint_dir, job_output_dir, write_table

#: Least share of trusted text that brings a word or a pair of words into the tables.
FREQUENT = 1e-6
#: One trusted document in this many sets the thresholds; the models learn from the others.
HELD_OUT = 5
#: Share of trusted documents of a language that its threshold accepts.
QUANTILE = 0.995
#: Symbols of average text that every document is taken to begin with, so that a few odd words do not decide.
PRIOR_SYMBOLS = 100
#: Trusted ids, eight bytes each, up to which they are sent to the documents; beyond, both sides are shuffled.
SENT_IDS = 4_000_000


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``gram`` and its number ``n`` in all texts."""

    def distinct(block: Block) -> dict[str, np.ndarray]:
        found, n = np.unique(grams(block)[0], return_counts=True)
        return {"gram": found, "n": n}

    rows = flat_map_texts(docs, text, [], "gram int, n long", distinct, size=8 << 20)
    return rows.groupBy("gram").agg(F.sum("n").alias("n"))


def discounted(counts: DataFrame, least: int = 1) -> tuple[DataFrame, DataFrame]:
    """Modified Kneser-Ney estimates from counts ``n`` of ``symbol`` after ``context``:
    the ``share`` of each pair seen ``least`` times or more, and the weight
    ``rest`` that a context leaves to shorter ones."""
    n1, n2, n3, n4 = (x or 0 for x in counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
    y = n1 / max(1, n1 + 2 * n2)
    ones, twos, more = (min(k, max(0.1 * k, k - (k + 1) * y * b / max(1, a))) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    taken = F.when(F.col("n") < least, F.col("n")).when(F.col("n") == 1, ones).when(F.col("n") == 2, twos).otherwise(more)
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum(taken).alias("left"))
    pairs = counts.where(F.col("n") >= least).join(contexts, "context").select("context", "symbol", ((F.col("n") - taken) / F.col("total")).alias("share"))
    return pairs, contexts.select("context", (F.col("left") / F.col("total")).alias("rest"))


@dataclass
class WordModel:
    """Probabilities of words after words. Words are known by their place in
    the sorted ``hashes``, from 1; 0 is any other word, and the last number
    stands before and after a text."""

    hashes: np.ndarray
    alone: np.ndarray  # probability of each word whatever precedes it
    rest: np.ndarray  # weight of that after each word
    pairs: np.ndarray
    shares: np.ndarray

    @property
    def size(self) -> int:
        return len(self.hashes) + 2

    def numbers(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word with the one before it, an end mark as the last word of a
        text, the document of each, and where words begin and end (no width for marks)."""
        words = block.lowered().spans(WORD_BYTES)
        place, found = look_up(self.hashes, words.hashes().view(np.int64))
        ends, mark = words.offsets[1:], self.size - 1
        doc = np.insert(words.doc, ends, np.arange(len(block)))
        after = np.insert(np.where(found, place + 1, 0), ends, mark)
        before = np.concatenate([[mark], after[:-1]])  # the mark after a text stands before the next
        return before, after, doc, np.stack([np.insert(at, ends, 0) for at in (words.starts, words.ends)])

    def log_probabilities(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        place, found = look_up(self.pairs, before * self.size + after)
        own = np.where(found, self.shares[place], 0.0) if len(self.shares) else 0.0
        return np.log(own + self.rest[before] * self.alone[after])


def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def fit_words(docs: DataFrame, text: str = "text") -> WordModel:
    """Count words and pairs of words over all texts and estimate their probabilities."""
    spark = docs.sparkSession

    def words(block: Block) -> dict[str, np.ndarray]:
        found, n = np.unique(block.lowered().spans(WORD_BYTES).hashes().view(np.int64), return_counts=True)
        return {"word": found, "n": n}

    counts = flat_map_texts(docs, text, [], "word long, n long", words, size=8 << 20).groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = max(1, int(np.ceil(FREQUENT * total)))
    # words seen once stand for all that are never seen
    hashes = counts.where(F.col("n") >= max(2, least)).select("word").orderBy("word").toArrow()["word"].to_numpy()
    empty = np.zeros(0)
    model = WordModel(hashes, empty, empty, empty, empty)
    sent, size = spark.sparkContext.broadcast(model), model.size

    def pairs(block: Block) -> dict[str, np.ndarray]:
        before, after, _, _ = sent.value.numbers(block)
        found, n = np.unique(before * size + after, return_counts=True)
        return {"pair": found, "n": n}

    rows = flat_map_texts(docs, text, [], "pair long, n long", pairs, size=8 << 20).groupBy("pair").agg(F.sum("n").alias("n"))
    stored = spark.read.parquet(write_table(rows, job_output_dir(spark, "word_pairs")))
    followed = stored.select(F.expr(f"pair div {size}").alias("context"), (F.col("pair") % size).alias("symbol"), "n")
    shares, rests = discounted(followed, least)
    # alone, a word counts the distinct words that it follows
    single, all_rest = discounted(followed.groupBy(F.lit(0).alias("context"), "symbol").agg(F.count("*").alias("n")))
    left, single, rests = all_rest.first(), single.toArrow(), rests.toArrow()
    alone, rest = np.full(size, (left.rest if left else 1.0) / size), np.ones(size)
    alone[single["symbol"].to_numpy()] += single["share"].to_numpy()
    rest[rests["context"].to_numpy()] = rests["rest"].to_numpy()
    found = shares.select((F.col("context") * size + F.col("symbol")).alias("pair"), "share").orderBy("pair").toArrow()
    return WordModel(hashes, alone, rest, found["pair"].to_numpy(), found["share"].to_numpy())


def log_probabilities(counts: DataFrame) -> np.ndarray:
    """Natural log probability of the last symbol of every possible sequence after the two before it."""
    spark = counts.sparkSession
    pair = F.lit(SYMBOLS)
    long = counts.select((F.col("gram") / pair).cast("int").alias("context"), (F.col("gram") % pair).alias("symbol"), "n").checkpoint()
    # shorter sequences count the distinct symbols that they follow
    middle = long.groupBy((F.col("context") % pair).alias("context"), "symbol").agg(F.count("*").alias("n")).checkpoint()
    short = middle.groupBy(F.lit(0).alias("context"), "symbol").agg(F.count("*").alias("n"))
    grid = spark.range(GRAMS).select((F.col("id") / SYMBOLS).cast("int").alias("c3"), (F.col("id") / SYMBOLS % SYMBOLS).cast("int").alias("c2"), (F.col("id") % SYMBOLS).cast("int").alias("s"), "id")
    p = F.lit(1.0 / SYMBOLS)
    for counted, context in ((short, F.lit(0)), (middle, F.col("c2")), (long, F.col("c3"))):
        pairs, contexts = discounted(counted)
        grid = grid.withColumn("c", context)
        grid = grid.join(pairs.withColumnsRenamed({"context": "pc", "symbol": "ps"}), (F.col("c") == F.col("pc")) & (F.col("s") == F.col("ps")), "left")
        grid = grid.join(contexts.withColumnRenamed("context", "cc"), F.col("c") == F.col("cc"), "left")
        p = F.coalesce("share", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * p
        grid = grid.select("c3", "c2", "s", "id", p.alias("p"))
        p = F.col("p")
    table = grid.select("id", F.ln("p").alias("p")).toArrow()
    out = np.zeros(GRAMS, np.float32)
    out[table["id"].to_numpy()] = table["p"].to_numpy()
    return out


def text_costs(block: Block, words: WordModel, spelling: np.ndarray) -> np.ndarray:
    """Natural log probability of each text."""
    before, after, doc, (starts, ends) = words.numbers(block)
    logs = words.log_probabilities(before, after)
    spelled = np.concatenate([[0.0], np.cumsum(spelling[grams(block)[0]], dtype=np.float64)])
    other = after == 0
    # a symbol is predicted from the two before it, so the first one of a text is free
    first = np.maximum(starts[other] - 1, block.offsets[:-1][doc[other]])
    logs[other] += spelled[ends[other]] - spelled[first]
    return np.bincount(doc, logs, len(block))


def judge(docs: DataFrame, trusted_ids: DataFrame, text: str = "text", lang: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` per byte, ``threshold`` and ``kept``.

    ``trusted_ids`` (``doc_id``) names the documents that the models and the
    thresholds are learned from. Languages without trusted text, null too,
    use the threshold of all trusted text. Null and empty texts have no
    perplexity and are not kept; without any trusted text nothing is judged
    and every other document is kept.
    """
    spark: SparkSession = docs.sparkSession
    ensure_checkpoint_dir(spark)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    trusted = trusted_ids.select("doc_id").distinct()
    trusted = F.broadcast(trusted) if trusted.count() <= SENT_IDS else trusted
    rows = docs.select("doc_id", F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    known = rows.join(trusted, "doc_id", "left_semi").where(~held_out)
    table = spark.sparkContext.broadcast((fit_words(known), log_probabilities(count_grams(known).checkpoint())))

    def measure(block: Block) -> dict[str, object]:
        return {"cost": -text_costs(block, *table.value), "size": np.diff(block.offsets)}

    scored = map_texts(rows, "text", "cost double, size long", measure, keep=["doc_id", "lang"]).checkpoint()
    own = scored.join(trusted, "doc_id", "left_semi").where(held_out & (F.col("size") > 0))
    usual = own.agg(F.sum("cost") / F.sum("size")).first()[0] or 0.0
    perplexity = F.exp((F.col("cost") + PRIOR_SYMBOLS * usual) / (F.col("size") + PRIOR_SYMBOLS)).alias("perplexity")
    limit = F.percentile_approx(perplexity, F.lit(quantile), F.lit(10_000)).alias("threshold")
    overall = own.agg(limit).first()[0]
    by_lang = own.groupBy(F.col("lang").alias("l")).agg(limit)
    joined = scored.select("doc_id", "lang", F.when(F.col("size") > 0, perplexity).alias("perplexity")).join(F.broadcast(by_lang), F.col("lang").eqNullSafe(F.col("l")), "left")
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"), F.lit(float("inf")))
    return joined.select("doc_id", "lang", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"))
