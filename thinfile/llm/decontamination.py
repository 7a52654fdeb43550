"""Benchmark decontamination with suffix arrays.

Each block of training texts gets a word-level suffix array. Every suffix of
every benchmark item is looked up in it by binary search, which yields all
places where a window of the item occurs verbatim and how far each match goes
on. The work is one pass over the documents without a shuffle; the benchmark,
the small side, is sent to the tasks in parts of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.text import Block, map_texts

WINDOW = 10
#: Characters of benchmark text that one pass over the documents carries.
PART_CHARS = 32_000_000
BLOCK_BYTES = 4 << 20
#: Letters a-z, digits and everything beyond ASCII, after lower-casing.
WORDS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


@dataclass
class Items:
    """Benchmark items as word numbers, with one query per window."""

    names: list[str]
    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place plus one
    words: np.ndarray
    starts: np.ndarray  # of each query in ``words``
    lengths: np.ndarray  # words that must match
    ends: np.ndarray  # of the query's item in ``words``
    item: np.ndarray

    @classmethod
    def of(cls, names: list[str], texts: list[str | None], window: int) -> Items:
        words = Block.of(texts).lowered().spans(WORDS)
        vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        length = np.minimum(words.counts, window)[words.doc]
        ends = words.offsets[1:][words.doc]
        at = np.arange(len(words.doc))
        full = at + length <= ends
        return cls(names, vocabulary, numbers.astype(np.int64) + 1, at[full], length[full], ends[full], words.doc[full])


def number_words(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Word numbers; 0 for words that no item has."""
    if not len(vocabulary):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def pack(words: np.ndarray, bits: int, n: int) -> np.ndarray:
    """The next ``n`` word numbers from each position in one integer, first word highest."""
    keys = np.zeros(len(words), np.uint64)
    for k in range(n):
        keys <<= np.uint64(bits)
        keys[: max(0, len(words) - k)] |= words[k:].astype(np.uint64)
    return keys


def suffix_array(words: np.ndarray, keys: np.ndarray, packed: int, depth: int) -> np.ndarray:
    """Positions of non-zero words, ordered by at least their first ``depth`` words.

    The first sort orders by ``packed`` words; prefix doubling then re-sorts
    only the suffixes that are still tied.
    """
    at = np.flatnonzero(words)
    order = at[np.argsort(keys[at], kind="stable")]
    first = np.ones(len(order), bool)
    first[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.zeros(len(words) + depth * 2 + packed, np.int64)
    while packed < depth:
        head = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        rank[order] = head + 1
        alone = first.copy()
        alone[:-1] &= first[1:]
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        key = (rank[order[tied]] << 32) | rank[order[tied] + packed]
        by = np.argsort(key, kind="stable")
        order[tied], key = order[tied][by], key[by]
        first[tied[1:]] |= key[1:] != key[:-1]
        packed *= 2
    return order


def bisect(values, keys: np.ndarray, low: np.ndarray, high: np.ndarray, right: bool) -> np.ndarray:
    """Binary search of many keys at once, each within its own range; ``values`` maps places to keys."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = values(np.where(open_, middle, 0))
        up = open_ & ((found <= keys) if right else (found < keys))
        low[up] = middle[up] + 1
        high[open_ & ~up] = middle[open_ & ~up]
    return low


def find(words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place in ``words`` where a query's window occurs: place, query, and words that match from there."""
    bits = max(1, len(items.vocabulary).bit_length())
    packed = 63 // bits
    if not len(items.starts) or not words.any():
        return (np.zeros(0, np.int64),) * 3
    keys, wanted = pack(words, bits, packed), pack(items.words, bits, packed)
    order = suffix_array(words, keys, packed, int(items.lengths.max()))
    query = np.arange(len(items.starts))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order))
    padded = np.concatenate([keys, np.zeros(int(items.lengths.max()) + packed, np.uint64)])
    for done in range(0, int(items.lengths.max()), packed):
        more = np.flatnonzero((items.lengths[query] > done) & (low < high))
        if not len(more):
            break
        q = query[more]
        free = (bits * np.maximum(0, packed - (items.lengths[q] - done))).astype(np.uint64)
        least = wanted[items.starts[q] + done] >> free << free
        most = least | ((np.uint64(1) << free) - np.uint64(1))
        if done == 0:
            ordered = keys[order]
            low[more], high[more] = np.searchsorted(ordered, least), np.searchsorted(ordered, most, "right")
        else:
            at = lambda places, d=done: padded[order[places] + d]
            low[more], high[more] = bisect(at, least, low[more], high[more], False), bisect(at, most, low[more], high[more], True)
        some = low < high
        query, low, high = query[some], low[some], high[some]
    sizes = high - low
    place = order[np.repeat(low, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
    query = np.repeat(query, sizes)
    length = items.lengths[query].copy()
    going = np.arange(len(place))
    while len(going):  # extend to the longest verbatim match
        i, j = place[going] + length[going], items.starts[query[going]] + length[going]
        inside = (i < len(words)) & (j < items.ends[query[going]])
        same = inside & (words[np.minimum(i, len(words) - 1)] == items.words[np.minimum(j, len(items.words) - 1)])
        going = going[same]
        length[going] += 1
    return place, query, length


def scan(block: Block, items: Items) -> dict[str, object]:
    found = block.lowered().spans(WORDS)
    # one 0 after each document, so that no match runs on into the next
    words = np.zeros(len(found.doc) + len(block), np.int64)
    words[np.arange(len(found.doc)) + found.doc] = number_words(found.hashes(), items.vocabulary)
    place, query, length = find(words, items)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + length, -1)
    hit = np.cumsum(cover[:-1]) > 0
    begins = found.offsets[:-1] + np.arange(len(block))
    doc = np.searchsorted(begins, place, "right") - 1
    longest = np.zeros(len(block), np.int64)
    np.maximum.at(longest, doc, length)
    pairs = np.unique(np.stack([doc, items.item[query]]), axis=1)
    spans, names = [[] for _ in range(len(block))], [[] for _ in range(len(block))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    for start, end in edges.reshape(-1, 2):
        d = np.searchsorted(begins, start, "right") - 1
        spans[d].append({"start": int(start - begins[d]), "end": int(end - begins[d])})
    for d, i in pairs.T:
        names[d].append(items.names[i])
    return {"n_words": found.counts, "longest_match": longest, "hit_spans": spans, "item_ids": names}


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = WINDOW, keep: list[str] | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """Verbatim benchmark passages in each document.

    Adds ``n_words``, ``longest_match`` (words), ``hit_spans`` (word ranges
    inside an occurring window, end exclusive) and ``item_ids``. An item
    shorter than ``window`` words must occur whole; null and empty items match
    nothing, null and empty documents have no words. Benchmark rows that share an
    id are one item with several texts. A benchmark of more than
    ``part_chars`` characters is matched in several passes.
    """
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col("text"), F.lit("")).alias("text")).distinct()
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // part_chars))
    spark = docs.sparkSession
    state = ["n_words", "longest_match", "hit_spans", "item_ids"]
    fields = "n_words long, longest_match long, hit_spans array<struct<start:int,end:int>>, item_ids array<string>"
    kept = [c for c in (docs.columns if keep is None else keep) if c not in state]
    made = None
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()
        sent = spark.sparkContext.broadcast(Items.of([r.item for r in own], [r.text for r in own], window))
        if made is None:
            last = parts == 1
            made = map_texts(docs, text, fields, lambda b, s=sent: scan(b, s.value), keep=kept if last else [*dict.fromkeys([*kept, text])], size=BLOCK_BYTES)
        else:
            earlier = made.withColumnsRenamed({c: f"__{c}" for c in state})
            later = map_texts(earlier, text, fields, lambda b, s=sent: scan(b, s.value), size=BLOCK_BYTES)
            made = later.withColumns({
                "longest_match": F.greatest("longest_match", "__longest_match"),
                "hit_spans": merge_spans(F.concat("hit_spans", "__hit_spans")),
                "item_ids": F.array_union("item_ids", "__item_ids"),
            }).drop(*[f"__{c}" for c in state])
    return made.withColumn("item_ids", F.array_distinct("item_ids")).select(*[F.col(f"`{c}`") for c in kept], *state)


def merge_spans(spans):
    """Word ranges without overlap, from ranges in any order."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def hit_words(spans):
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
