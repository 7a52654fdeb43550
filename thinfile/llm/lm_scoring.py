"""Score whole texts with the context-mixing model and with word frequencies.

All texts are reduced to their distinct tokens with counts. Every part of the
model learns from the counts of all training texts, and gives each distinct
token one probability; the documents then look their tokens up. Frequent tokens, of
which there can only be ``1 / FREQUENT``, are sent to the tasks; the others
are looked up by a join on the token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.llm.context_mixing import CONTEXTS, END, SPACE, Code, Mixer, Model, Tokens, count, decisions, token_keys, token_slopes
from thinfile.llm.text import WORD_BYTES, Block, blocks, flat_map_texts, map_texts, ragged
from thinfile.session import ensure_checkpoint_dir, job_output_dir, write_table

CUES = 7
#: The mixer learns from one in this many tokens first, then each time from as many as before.
SHARES = 16
#: Least share of all tokens that makes a token frequent.
FREQUENT = 1e-6
#: A predictor has about eight slots for each distinct token, at most 2**21.
MIN_BITS, MAX_BITS = 14, 21
#: Distinct tokens that one task counts into its own copy of the tables.
TASK_TOKENS = 1 << 20
SEGMENT = 1 << 16
#: Bytes of distinct tokens that are worked on at once.
TOKEN_BYTES = 1 << 16


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of its own in the checkpoint folder; compressed
    columns take a fraction of what checkpointed rows do."""
    spark = rows.sparkSession
    return spark.read.parquet(write_table(rows, job_output_dir(spark, name)))


def common_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each byte is coded in all texts, and the hashes of their most frequent words."""

    def distinct(block: Block) -> dict[str, np.ndarray]:
        words = block.lowered().spans(WORD_BYTES)
        coded = np.bincount(words.block.data[WORD_BYTES[words.block.data]], minlength=256)
        coded[[SPACE, END]] = len(words.doc), len(block)
        found, n = np.unique(words.hashes().view(np.int64), return_counts=True)
        return {"word": np.concatenate([np.arange(256), found]), "byte": np.arange(256 + len(found)) < 256, "n": np.concatenate([coded, n])}

    counts = flat_map_texts(docs, "text", [], "word long, byte boolean, n long", distinct, size=8 << 20).groupBy("byte", "word").agg(F.sum("n").alias("n"))
    # bytes come first, then the most frequent words
    top = counts.orderBy(F.desc("byte"), F.when(F.col("byte"), F.col("word")), F.desc("n"), "word").limit(256 + CUES).toArrow()
    n, words = top["n"].to_numpy(), top["word"].to_numpy()
    return (n[:256], words[256:].view(np.uint64)) if len(n) else (np.zeros(256), np.zeros(0, np.uint64))


def vocabulary(docs: DataFrame, cues: np.ndarray) -> DataFrame:
    """Every distinct token after each cue: its occurrences ``n``, those in
    training texts ``trained``, the number of those ``texts``, and ``c``, the
    word's training count after any cue."""

    def distinct(block: Block, learn: np.ndarray) -> dict[str, object]:
        tokens = Tokens(block, cues)
        order = np.argsort(tokens.keys, kind="stable")
        keys, doc = tokens.keys[order], tokens.doc[order]
        new = np.append(True, keys[1:] != keys[:-1])
        begins, first = np.flatnonzero(new), order[new]
        learned = learn.astype(bool)[doc]
        new[1:] |= doc[1:] != doc[:-1]
        return {
            "word": tokens.spelling(first).strings(),
            "cue": tokens.cue[first],
            "n": np.diff(begins, append=len(keys)),
            "trained": np.add.reduceat(learned, begins, dtype=np.int64),
            "texts": np.add.reduceat(learned & new, begins, dtype=np.int64),
        }

    rows = flat_map_texts(docs, "text", ["learn"], "word string, cue int, n long, trained long, texts long", distinct, size=8 << 20)
    # one shuffle serves the token counts and the words' sums over all cues
    rows = rows.repartition("word").groupBy("word", "cue").agg(*[F.sum(c).alias(c) for c in ("n", "trained", "texts")])
    same_word = Window.partitionBy("word")
    rows = rows.withColumns({"c": F.sum("trained").over(same_word), "first": F.min("cue").over(same_word) == F.col("cue")})
    return stored(rows, "vocabulary")


def count_contexts(tokens: DataFrame, distinct: int, code: Code) -> np.ndarray:
    """The predictors' tables over all training tokens."""
    bits = min(MAX_BITS, max(MIN_BITS, distinct.bit_length() + 3))
    segments = max(1, (1 << bits) // SEGMENT)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CONTEXTS, 1 << bits, 2), np.float32)
        for batch in batches:
            for rows, block in blocks(batch.column(0), TOKEN_BYTES):
                count(decisions(block, batch.column(1)[rows].to_numpy(), code, bits), batch.column(2)[rows].to_numpy(), table)
        parts = table.reshape(CONTEXTS * segments, -1)
        full = np.flatnonzero(parts.any(axis=1))
        for i in full.tolist():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([parts[i].tobytes()])], names=["part", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                more = np.frombuffer(counts.as_buffer(), np.float32)
                sums[part] = sums[part] + more if part in sums else more.copy()
        for part, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()])], names=["part", "counts"])

    own = tokens.where("trained > 0").select("word", "cue", "trained").coalesce(max(1, distinct // TASK_TOKENS))
    tables = own.mapInArrow(tally, "part int, counts binary").repartition("part").mapInArrow(total, "part int, counts binary")
    out = np.zeros((CONTEXTS * segments, (2 << bits) // segments), np.float32)
    for row in tables.toLocalIterator():
        out[row.part] = np.frombuffer(row.counts, np.float32)
    return out.reshape(CONTEXTS, 1 << bits, 2)


def learn_mixer(tokens: DataFrame, counts: np.ndarray, code: Code) -> Mixer:
    """Learn the mixer online from all training tokens. A checksum deals them
    into shares, so the order of rows does not matter."""
    mixer, bits = Mixer(), int(counts.shape[1]).bit_length() - 1
    table = tokens.sparkSession.sparkContext.broadcast(counts)

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, block in blocks(batch.column(0), TOKEN_BYTES):
                cue, times, texts = (batch.column(i)[rows].to_numpy() for i in (1, 2, 3))
                own = token_slopes(decisions(block, cue, code, bits), times, texts, table.value, mixer)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "slope"])

    learned = tokens.where("trained > 0").select("word", "cue", "trained", "texts")
    share, begin, end = F.pmod(F.xxhash64("word", "cue"), F.lit(SHARES)), 0, 1
    while begin < SHARES:
        parts = learned.where((share >= begin) & (share < end)).mapInArrow(slopes, "place int, slope double")
        sums = parts.groupBy("place").agg(F.sum("slope").alias("slope")).orderBy("place").toArrow()
        if len(sums):
            mixer.step(sums["slope"].to_numpy())
        begin, end = end, 2 * end
    table.destroy()
    return mixer


def score_texts(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every text; the model learns from rows where ``learn`` is true.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (add-one word
    frequencies), ``score`` (the mixing model), both log10 probabilities, and
    ``bits_per_byte`` of the coded text. Null and empty texts hold only their
    end mark. Repeated rows are scored, and learned from, each.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.coalesce(learn, F.lit(True)).alias("learn"))
    coded, cues = common_words(rows.where("learn"))
    code = Code(coded)

    words = vocabulary(rows, cues)
    all_tokens, train_tokens, known_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("first") & (F.col("c") > 0)), F.count("*")).first()
    fitted = None
    if train_tokens:
        counts = count_contexts(words, distinct, code)
        fitted = Model.of(code, counts, learn_mixer(words, counts, code))
    model = spark.sparkContext.broadcast(fitted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch.column(0), TOKEN_BYTES):
                cue = batch.column(1)[rows].to_numpy()
                keys = token_keys(block.hashes(block.offsets[:-1], block.offsets[1:]), cue).view(np.int64)
                scores = model.value.score(block, cue) if model.value else np.zeros(len(block))
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(2)[rows], batch.column(3)[rows], pa.array(scores.astype(np.float32))], names=["key", "n", "c", "score"])

    scored = stored(words.select("word", "cue", "n", "c").mapInArrow(judge, "key long, n long, c long, score float"), "token_scores")
    frequent = scored.where(F.col("n") >= FREQUENT * all_tokens).select("key", "c", "score").orderBy("key").toArrow()
    table = spark.sparkContext.broadcast(tuple(frequent.column(i).to_numpy() for i in range(3)))

    def look_up(block: Block) -> dict[str, object]:
        keys, known, score = table.value
        tokens = Tokens(block, cues)
        own, n_docs = tokens.keys.view(np.int64), len(block)
        at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
        found = keys[at] == own if len(keys) else np.zeros(len(own), bool)
        doc, at = tokens.doc[found], at[found]
        return {
            "n_tokens": np.diff(tokens.offsets),
            "coded_bytes": block.sums(np.ones(len(block.data), bool)),
            "known": np.bincount(doc, known[at] > 0, n_docs).astype(np.int64),
            "base": np.bincount(doc, np.log10(known[at] + 1.0), n_docs),
            "model": np.bincount(doc, score[at], n_docs),
            "rare": ragged(own[~found], np.bincount(tokens.doc[~found], minlength=n_docs)),
        }

    fields = "n_tokens long, coded_bytes long, known long, base double, model double, rare array<long>"
    looked = stored(map_texts(rows, "text", fields, look_up, keep=["doc_id"]).withColumn("row", F.monotonically_increasing_id()), "text_scores")
    rare = looked.select("row", F.explode("rare").alias("key")).join(scored.where(F.col("n") < FREQUENT * all_tokens), "key")
    rare = rare.groupBy("row").agg(F.count_if(F.col("c") > 0).alias("more_known"), F.sum(F.log10(F.col("c") + 1.0)).alias("more_base"), F.sum("score").alias("more_model"))
    joined = looked.drop("rare").join(rare, "row", "left")
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    spread = float(np.log10(train_tokens + known_words + 1))
    return joined.select(
        "doc_id",
        "n_tokens",
        add("known", "more_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (add("base", "more_base") - F.col("n_tokens") * spread).alias("base_score"),
        add("model", "more_model").alias("score"),
        (-add("model", "more_model") * float(np.log2(10)) / F.greatest("coded_bytes", F.lit(1))).alias("bits_per_byte"),
    )
