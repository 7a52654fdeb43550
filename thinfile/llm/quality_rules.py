"""Quality rules as a short-circuit cascade.

Each rule judges a block of documents at once and sees only the documents
that earlier rules left. A bounded sample gives each rule's running time and
the share of documents it rejects; the cascade runs the rules with the most
rejections per second first. The order changes the cost, never the verdict:
a document is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.text import WORD_BYTES, Block, byte_set, map_texts, repeats

SYMBOLS = byte_set(b"#*$%&|<>")
UPPER = byte_set(bytes(range(65, 91)))
LETTERS = byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
REPEAT_WINDOW = 5
#: Documents that the cost estimate looks at, and characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 20_000


@dataclass(frozen=True)
class Rule:
    """``rejects`` marks the documents of a block that the rule turns down."""

    name: str
    rejects: Callable[[Block], np.ndarray]


def word_counts(block: Block) -> np.ndarray:
    return block.spans(WORD_BYTES).counts


def word_chars(block: Block) -> np.ndarray:
    """Code points in words: UTF-8 continuation bytes do not count."""
    return block.sums(WORD_BYTES[block.data] & ((block.data & 0xC0) != 0x80))


def symbols(block: Block) -> np.ndarray:
    return block.sums(SYMBOLS[block.data])


def duplicate_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    lines = block.spans(np.arange(256) != 10)
    words = np.concatenate([[0], np.cumsum(WORD_BYTES[block.data])])
    full = words[lines.ends] > words[lines.starts]
    doc = lines.doc[full]
    _, later = repeats(doc, block.hashes(lines.starts[full], lines.ends[full]))
    return np.bincount(doc[later], minlength=len(block))


def repeated_words(block: Block) -> np.ndarray:
    """Words inside five-word windows that occur twice or more in their document."""
    words = block.spans(WORD_BYTES)
    at, keys = words.windows(words.hashes(), REPEAT_WINDOW)
    often, _ = repeats(words.doc[at], keys)
    cover = np.zeros(len(words.doc) + 1, np.int32)
    np.add.at(cover, at[often], 1)
    np.add.at(cover, at[often] + REPEAT_WINDOW, -1)
    return np.bincount(words.doc[np.cumsum(cover[:-1]) > 0], minlength=len(block))


def lines_with_words(block: Block) -> np.ndarray:
    lines = block.spans(np.arange(256) != 10)
    words = np.concatenate([[0], np.cumsum(WORD_BYTES[block.data])])
    return np.bincount(lines.doc[words[lines.ends] > words[lines.starts]], minlength=len(block))


TOO_SHORT = Rule("too_short", lambda b: word_counts(b) < 10)
REPETITIVE = Rule("repetitive", lambda b: 100 * repeated_words(b) > 20 * word_counts(b))
BASE_RULES = (TOO_SHORT, REPETITIVE)
STYLE_RULES = (
    Rule("symbols", lambda b: 10 * symbols(b) > word_counts(b)),
    Rule("duplicate_lines", lambda b: 10 * duplicate_lines(b) > 3 * lines_with_words(b)),
    Rule("shouting", lambda b: 10 * b.sums(UPPER[b.data]) > 4 * b.sums(LETTERS[b.data])),
    Rule("word_length", lambda b: (word_chars(b) < 2 * word_counts(b)) | (word_chars(b) > 15 * word_counts(b))),
    Rule("no_letters", lambda b: 2 * b.sums(LETTERS[b.data]) < b.sums(WORD_BYTES[b.data])),
)


def plan_cascade(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> list[Rule]:
    """Order ``rules`` by rejections per second, measured on a bounded sample.

    The sample is at most ``SAMPLE_DOCS`` texts picked by a hash of the text,
    so it does not favour one source or writing date. An empty table leaves
    the order as given.
    """
    picked = docs.select(F.col(text).alias("t")).where(F.pmod(F.xxhash64("t"), F.lit(8)) == 0)
    sample = Block.of([r.t for r in picked.select(F.substring("t", 1, SAMPLE_CHARS).alias("t")).limit(SAMPLE_DOCS).collect()])
    if not len(sample):
        return list(rules)

    def gain(rule: Rule) -> float:
        rule.rejects(sample)
        began = time.perf_counter()
        share = rule.rejects(sample).mean()
        return share / max(time.perf_counter() - began, 1e-9)

    return sorted(rules, key=gain, reverse=True)


def survivors(block: Block, rules: Sequence[Rule], alive: np.ndarray | None = None) -> np.ndarray:
    """Documents that no rule rejects; each rule runs only on what is left."""
    alive = np.ones(len(block), bool) if alive is None else alive.copy()
    for rule in rules:
        left = np.flatnonzero(alive)
        if not len(left):
            break
        alive[left[rule.rejects(block.take(alive))]] = False
    return alive


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """``docs`` with a column ``kept``: false when any rule rejects the text.

    Null and empty texts have no words and are rejected as too short.
    Repeated rows get the same verdict each; an input column named ``kept``
    is replaced.
    """
    order = plan_cascade(docs, rules, text)
    return map_texts(docs, text, "kept boolean", lambda block: {"kept": survivors(block, order)})


def report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document's base statistics and verdict.

    The statistics cover all documents; the style rules run as a cascade over
    those that pass the base rules.
    """
    order = plan_cascade(docs, STYLE_RULES, text)

    def compute(block: Block) -> dict[str, np.ndarray]:
        n, repeated = word_counts(block), repeated_words(block)
        failed = (n < 10) | (100 * repeated > 20 * n)
        return {
            "n_words": n,
            "word_chars": word_chars(block),
            "n_symbols": symbols(block),
            "n_dup_lines": duplicate_lines(block),
            "n_repeat_words": repeated,
            "base_failed": failed,
            "kept": survivors(block, order, ~failed),
        }

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return map_texts(docs, text, fields, compute, keep=["doc_id"])
