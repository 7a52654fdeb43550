"""Language-model scores by online logistic context mixing.

A text is coded as its lower-cased words, each followed by a space, then an
end mark. Every byte becomes the binary decisions of a fixed prefix code.
Several predictors guess each decision: each hashes one context (the word so
far, the last bytes, the previous word) with the place in the code into a
table of how often the decision was zero or one in the training texts. A
mixer adds the predictions in the logistic domain with weights chosen by a
gate, the confidence of two predictors; a last table refines the mixed
probability. Both learn online from all training tokens, one share of them
after the other, with what a token itself adds to the counts of a document
taken out. The score of a text is the sum of its decisions' log probabilities.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from thinfile.llm.text import WORD_BYTES, Block, mix

SPACE, END = 32, 10
CONTEXTS = 5
GATES = 25
STEPS = 33  # of the refining table, over log odds from -8 to 8


class Code:
    """A prefix code over all 256 byte values, short for frequent ones."""

    def __init__(self, counts: np.ndarray):
        heap = [(float(c) + 1e-3, i, (i,)) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        node = 0
        while len(heap) > 1:
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            for bit, part in enumerate((a, b)):
                for symbol in part[2]:
                    paths[symbol].append((node, bit))
            heapq.heappush(heap, (a[0] + b[0], 256 + node, a[2] + b[2]))
            node += 1
        self.lengths = np.array([len(p) for p in paths])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.nodes = np.array([n for p in paths for n, _ in reversed(p)], np.int64)
        self.bits = np.array([b for p in paths for _, b in reversed(p)], np.int64)
        self.marks = mix(np.arange(1, 256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Tokens:
    """Tokens of some documents: lower-cased words, then one end mark each.

    The cue of a token is the latest of a few frequent words before it in the
    document, by its number from 1, or 0. It stands for the whole history, so
    a token has few contexts and its probability is computed once for each.
    """

    def __init__(self, texts: Block, cues: np.ndarray):
        words = texts.lowered().spans(WORD_BYTES)
        ends = words.offsets[1:]
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.doc = np.insert(words.doc, ends, np.arange(len(texts)))
        self.hashes = np.insert(words.hashes(), ends, END_HASH)
        self.data = np.append(words.block.data, np.uint8(END))
        self.starts = np.insert(words.starts, ends, len(self.data) - 1)
        self.ends = np.insert(words.ends, ends, len(self.data))
        number = np.zeros(len(self.hashes), np.int64)
        for n, cue in enumerate(cues, 1):
            number[self.hashes == cue] = n
        place = np.maximum.accumulate(np.where(number > 0, np.arange(len(number)), 0)) if len(number) else number
        before = np.concatenate([[0], place[:-1]]) if len(place) else place
        self.cue = np.where(before >= self.offsets[:-1][self.doc], number[before], 0)
        self.cue[:1] = 0
        self.keys = token_keys(self.hashes, self.cue)

    def spelling(self, chosen: np.ndarray) -> Block:
        """The chosen tokens' texts."""
        starts, sizes = self.starts[chosen], self.ends[chosen] - self.starts[chosen]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return Block(self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets)


def token_keys(hashes: np.ndarray, cue: np.ndarray) -> np.ndarray:
    return mix(hashes + cue.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


END_HASH = Block.of(["\n"]).hashes(np.array([0]), np.array([1]))[0]


@dataclass
class Decisions:
    slots: np.ndarray  # one row for each predictor
    bits: np.ndarray
    token: np.ndarray


def decisions(words: Block, cue: np.ndarray, code: Code, table_bits: int) -> Decisions:
    """The binary decisions of tokens (each a document of ``words``), which are
    coded with a space after each, and their slots in every table."""
    words = Block(np.insert(words.data, words.offsets[1:], SPACE), words.offsets + np.arange(len(words.offsets)))
    at = np.arange(len(words.data))
    token = np.repeat(np.arange(len(words)), np.diff(words.offsets))
    begin = words.offsets[:-1][token]
    so_far = words.hashes(begin, at)
    three = words.hashes(np.maximum(begin, at - 3), at)
    mark = mix((cue[token] + 1).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    hashed = (so_far, words.hashes(np.maximum(begin, at - 2), at), words.hashes(np.maximum(begin, at - 4), at), three + mark, so_far + mark)
    lengths = code.lengths[words.data]
    rows = np.repeat(at, lengths)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + code.begins[words.data][rows]
    node = code.marks[code.nodes[place]]
    slots = np.empty((CONTEXTS, len(rows)), np.int32)
    for k, h in enumerate(hashed):
        slots[k] = ((h[rows] ^ node) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - table_bits)
    return Decisions(slots, code.bits[place], token[rows])


def count(d: Decisions, times: np.ndarray, counts: np.ndarray) -> None:
    """Add decisions to ``counts`` (predictor, slot, bit), each as often as its token occurs."""
    for k in range(CONTEXTS):
        np.add.at(counts[k].reshape(-1), d.slots[k].astype(np.int64) * 2 + d.bits, times[d.token].astype(counts.dtype))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one; 0 where nothing was counted."""
    return np.log((counts[..., 1] + 0.05) / (counts[..., 0] + 0.05)).astype(np.float32)


def confidence(counts: np.ndarray) -> np.ndarray:
    """How much a slot has seen, in five grades."""
    return np.digitize(counts.sum(axis=-1), (1, 4, 32, 1024)).astype(np.uint8)


class Mixer:
    """Gated weights and the refining table.

    Learning is an online Newton method: ``slopes`` of the coding cost add up
    over any number of tasks, and ``step`` follows the sum.
    """

    def __init__(self) -> None:
        self.weights = np.full((GATES, CONTEXTS), 1 / CONTEXTS, np.float32)
        grid = np.linspace(-8, 8, STEPS, dtype=np.float32)
        self.refined = np.tile(grid, (GATES, 1))

    def combine(self, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mixed log odds, refined log odds, and the place in the refining table."""
        mixed = np.zeros(odds.shape[1], np.float32)
        for k in range(CONTEXTS):
            mixed += self.weights[:, k][gate] * odds[k]
        np.clip(mixed, -7.99, 7.99, out=mixed)
        place = (mixed + 8) * ((STEPS - 1) / 16)
        low = place.astype(np.int32)
        share = place - low
        flat, cell = self.refined.ravel(), gate.astype(np.int32) * STEPS + low
        return mixed, (mixed + flat[cell] * (1 - share) + flat[cell + 1] * share) / 2, place

    def slopes(self, odds: np.ndarray, gate: np.ndarray, bits: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Slopes of the coding cost, and bounds of its curvature, over decisions that occur ``times`` each."""
        mixed, refined, place = self.combine(odds, gate)
        p, q = 1 / (1 + np.exp(-mixed)), 1 / (1 + np.exp(-refined))
        error, bends = times * (bits - p), times * bend(mixed)
        first = np.stack([np.bincount(gate, error * odds[k], GATES) for k in range(CONTEXTS)], axis=1)
        second = np.empty((GATES, CONTEXTS, CONTEXTS))
        for j in range(CONTEXTS):
            bent = bends * odds[j]
            for k in range(j + 1):
                second[:, j, k] = second[:, k, j] = np.bincount(gate, bent * odds[k], GATES)
        low = place.astype(np.int64)
        cell, share = gate.astype(np.int64) * STEPS + low, place - low
        spread = lambda values: np.bincount(cell, values * (1 - share), GATES * STEPS) + np.bincount(cell + 1, values * share, GATES * STEPS)
        return np.concatenate([first.ravel(), second.ravel(), spread(times * (bits - q)) / 2, spread(times * bend(refined)) / 4])

    def step(self, slopes: np.ndarray) -> None:
        """Learn from the summed slopes of some tokens."""
        sizes = np.cumsum([GATES * CONTEXTS, GATES * CONTEXTS**2, GATES * STEPS])
        first, second, error, bends = np.split(slopes, sizes)
        second = second.reshape(GATES, CONTEXTS, CONTEXTS) + np.eye(CONTEXTS)
        self.weights += np.linalg.solve(second, first.reshape(GATES, CONTEXTS, 1))[..., 0].astype(np.float32)
        self.refined += (error / (bends + 1)).reshape(GATES, STEPS).astype(np.float32)


def bend(odds: np.ndarray) -> np.ndarray:
    """Curvature of the parabola that touches the coding cost at some log odds
    and is nowhere below it, so that a step to its lowest point cannot overshoot."""
    size = np.maximum(np.abs(odds), 1e-3)
    return np.tanh(size / 2) / (2 * size)


def token_slopes(d: Decisions, times: np.ndarray, texts: np.ndarray, counts: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Slopes over tokens that occur ``times`` in ``texts`` documents, all of them in ``counts``.
    What a token adds in one document is taken out of the counts that predict it there."""
    own = np.stack([counts[k][d.slots[k]] for k in range(CONTEXTS)])
    own[:, np.arange(len(d.bits)), d.bits] -= (times / texts)[d.token].astype(np.float32)
    np.maximum(own, 0, out=own)
    grade = confidence(own[[0, -1]])
    return mixer.slopes(log_odds(own), grade[0] * 5 + grade[1], d.bits, times[d.token])


def cost(refined: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """log10 probability of each decision."""
    return -np.logaddexp(0, np.where(bits == 1, -refined, refined)) / np.float32(np.log(10))


@dataclass
class Model:
    code: Code
    table_bits: int
    odds: np.ndarray
    grades: np.ndarray  # of the first and the last predictor
    mixer: Mixer

    @classmethod
    def of(cls, code: Code, counts: np.ndarray, mixer: Mixer) -> Model:
        table_bits = int(counts.shape[1]).bit_length() - 1
        return cls(code, table_bits, np.stack([log_odds(c) for c in counts]).astype(np.float16), confidence(counts[[0, -1]]), mixer)

    def score(self, words: Block, cue: np.ndarray) -> np.ndarray:
        """log10 probability of each token after its cue."""
        d = decisions(words, cue, self.code, self.table_bits)
        odds = np.stack([self.odds[k][d.slots[k]] for k in range(CONTEXTS)]).astype(np.float32)
        gate = self.grades[0][d.slots[0]] * 5 + self.grades[1][d.slots[-1]]
        _, refined, _ = self.mixer.combine(odds, gate)
        return np.bincount(d.token, cost(refined, d.bits), len(words))
