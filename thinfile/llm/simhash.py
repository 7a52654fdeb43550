"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits agree on at least half
of ``2 * max_bits`` blocks of bits. Every choice of that many blocks is a join
key, so each close pair meets under at least one key; the Hamming distance is
then checked. With three bits a key holds 32 bits, which keeps unrelated
fingerprints apart in tables of billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.components import connected_components
from thinfile.llm.text import WORD_BYTES, Block, map_texts
from thinfile.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one key that a task compares at once; larger groups are
#: split into tiles and every pair of tiles is compared.
TILE = 4096


def fingerprints(block: Block, n: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each document's word shingles as signed 64-bit integers.

    A text with fewer than ``n`` words is one shingle; one without words has
    fingerprint zero.
    """
    words = block.spans(WORD_BYTES)
    inside = WORD_BYTES[block.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    # words joined by single spaces, so that every shingle is one slice
    joined = np.where(inside, block.lowered().data, 32).astype(np.uint8)[keep].tobytes()
    place = np.cumsum(keep) - 1
    first = np.flatnonzero(words.doc[: max(0, len(words.doc) - n + 1)] == words.doc[n - 1 :])
    last = first + n - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    first, last = np.concatenate([first, words.offsets[short]]), np.concatenate([last, words.offsets[short + 1] - 1])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    begins, ends = place[words.starts[first]].tolist(), (place[words.ends[last] - 1] + 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(begins, ends, strict=True)), np.uint64, len(begins))
    out = np.zeros(len(block), np.uint64)
    if len(hashes):
        docs, at, sizes = np.unique(words.doc[first], return_index=True, return_counts=True)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, at, axis=0, dtype=np.int64)
        out[docs] = np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out.view(np.int64)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks, as signed integers, of every choice of half the blocks."""
    edges = np.linspace(0, 64, 2 * max_bits + 1).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; the sign bit counts like any other."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def stars(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of one group as far as their
    distances do: a search from one fingerprint claims all it reaches, so
    there are fewer links than fingerprints."""
    left, nodes, roots = prints, [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            near = distance(left, frontier.pop()) <= max_bits
            if near.any():
                reached = left[near]
                nodes.append(reached)
                roots.append(np.full(len(reached), root))
                frontier.extend(reached)
                left = left[~near]
    if not nodes:
        return prints[:0], prints[:0]
    return np.concatenate(nodes), np.concatenate(roots)


def _link_runs(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]).any(axis=1)]))
    sizes = np.diff(np.concatenate([starts, [len(groups)]]))
    two = starts[sizes == 2]
    two = two[distance(prints[two], prints[two + 1]) <= max_bits]
    found = [(prints[two + 1], prints[two]), *(stars(prints[s : s + n], max_bits) for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True))]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def link(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that
    join them into the same components as all pairs within ``max_bits`` would."""
    if max_bits == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("false")
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(max_bits))])
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("k.choice", "k.bits", "fp")
    shared = keyed.groupBy("choice", "bits").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE)
    own = F.pmod(F.xxhash64("fp"), tiles)
    dealt = keyed.join(shared, ["choice", "bits"]).select("choice", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other"), "fp")
    group = ["choice", "bits", "low", "high"]
    dealt = dealt.select("choice", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = _link_runs(rows[:, :4], rows[:, 4], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)])
            # the last group may go on in the next batch
            whole = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
            cut = whole[-1] + 1 if len(whole) else 0
            held = rows[cut:]
            if cut:
                yield links(rows[:cut])
        if len(held):
            yield links(held)

    return dealt.repartition(*group).sortWithinPartitions(*group, "fp").mapInArrow(run, "a long, b long")


def group_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``fingerprint`` (hex) and ``component_id``, the smallest
    id among all documents that chains of close fingerprints connect it with.

    One row per input row, repeated rows included; ``text_hash`` identifies
    the text. Null and empty texts share fingerprint zero. Ids may be null:
    such rows are grouped too, and only a group without any id has a null
    ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("text_hash"))
    prints = map_texts(source, "text", "fp long", lambda block: {"fp": fingerprints(block, words)}, keep=["doc_id", "text_hash"]).checkpoint()
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    found = connected_components(link(firsts.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    classes = firsts.join(found, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = classes.join(least, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest id.

    Rows that repeat another row in every column are dropped; rows without an
    id stay, as no id says which of them to keep.
    """
    groups = group_duplicates(docs, text, doc_id, words, max_bits)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    left = docs.join(others, (docs[f"`{doc_id}`"] == others["__id"]) & (F.xxhash64(docs[f"`{text}`"]) == others["__hash"]), "left_anti")
    return left.dropDuplicates()
