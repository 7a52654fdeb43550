"""Three-symbol sequences over 128 symbol classes: at most 2**21 of them, whatever the corpus."""

from __future__ import annotations

import numpy as np

from thinfile.llm.text import Block

SYMBOLS = 128
GRAMS = SYMBOLS**3
#: Printable ASCII stands for itself, control bytes are one class, bytes of other scripts share 32.
SYMBOL = np.array([b - 31 if 32 <= b < 127 else 96 + b % 32 if b >= 128 else 0 for b in range(256)], np.int64)


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of each document and the document of each, with one class-0 mark before a text and one after it."""
    ends = block.offsets[1:]
    symbols = np.insert(SYMBOL[block.data], np.concatenate([block.offsets[:-1], ends]), 0)
    doc = np.repeat(np.arange(len(block)), np.diff(block.offsets) + 2)
    # np.insert keeps the order of equal places: the end mark of a text comes after its start mark
    same = doc[2:] == doc[:-2]
    return (symbols[:-2] * SYMBOLS**2 + symbols[1:-1] * SYMBOLS + symbols[2:])[same], doc[2:][same]
