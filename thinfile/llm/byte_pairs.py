"""Byte-level BPE encoding and decoding of whole texts.

The merge ranks are compiled into a finite-state transducer that reads a
piece of text byte by byte. Its states are made when a text first needs them;
each stands for all the tokens that the last bytes can belong to. Two tokens
may stand side by side exactly if merging their joined bytes gives the same two
tokens again, and a sequence of such neighbours is the one that merging the
whole piece gives. So every prefix of a piece has one last token, and a token
leaves the transducer once all places where the next one may begin agree on it,
which takes no more than the length of the vocabulary's longest tokens.

Decoding joins the tokens' bytes in runs and feeds them to an incremental
UTF-8 decoder, so characters whose bytes lie in several tokens or runs come
out whole.

Null and empty texts have no tokens. Rows keep their order within a partition,
repeated rows are encoded alike, and other columns stay; an input column named
like a new one is replaced. Memory is bounded by a block of texts (at least one
text), the vocabulary, one state for each beginning of a token, and tables of
known neighbours and short pieces that start anew when full.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from thinfile.llm.text import Block, map_texts, map_values, ragged

#: How the vocabularies of this family split a text into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of neighbouring tokens that a task remembers before it starts anew.
NEIGHBOURS = 600_000
#: Pieces of text whose tokens a task remembers before it starts anew, and the longest such piece.
PIECES, PIECE_BYTES = 300_000, 64
#: Bytes that a piece of text is read in at a time.
RUN_BYTES = 1 << 10
#: Bytes of text encoded together (at least one text), and tokens decoded at a time.
BLOCK_BYTES, RUN_TOKENS = 1 << 22, 1 << 16


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file: a token in base64 and its rank in each line.
    Without a path, the multi-purpose one of the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class State:
    """What the last bytes can belong to: ``place`` is where the longest run of
    them that begins a token stands in the trie. ``ends`` holds size and rank of
    the tokens that end here, longest first, ``open`` the sizes of all unfinished
    ones."""

    __slots__ = ("place", "shorter", "ends", "open", "steps")

    def __init__(self, place: int, shorter: State | None, ends: tuple[tuple[int, int], ...], open_: tuple[int, ...]):
        self.place, self.shorter, self.ends, self.open, self.steps = place, shorter, ends, open_, {}


#: Stands before the first token.
NOTHING = -1


class Transducer:
    """Tokens of byte strings under a vocabulary of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.places: dict[int, int] = {}  # of the trie, by the place before and the next byte
        self.sizes, self.ends, inner = array("i", [0]), array("i", [NOTHING]), {0}
        for token, rank in ranks.items():
            place = 0
            for size, byte in enumerate(token, 1):
                inner.add(place)
                place = self.places.setdefault(place << 8 | byte, len(self.ends))
                if place == len(self.ends):
                    self.sizes.append(size)
                    self.ends.append(NOTHING)
            self.ends[place] = rank
        self.inner = bytes(place in inner for place in range(len(self.ends)))
        self.borders: dict[int, tuple[list, list]] = {}
        self.neighbours: dict[int, bool] = {}
        self.start = State(0, None, (), (0,))
        self.states = {0: self.start}

    def border(self, token: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]]:
        """What stands first and last while the bytes of a token are merged,
        each with the rank of the merge that ends it."""
        if token not in self.borders:
            whole, first, last = self.tokens[token], [], []
            parts = [whole[i : i + 1] for i in range(len(whole))]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if i == 0:
                    first.append((parts[0], rank))
                if i == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.borders[token] = [*first, (whole, inf)], [*last, (whole, inf)]
        return self.borders[token]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether no merge joins bytes of both tokens. Of equal merges the left one comes first."""
        first, ranks = self.border(token)[0], self.ranks
        for a, a_ends in self.border(last)[1]:
            for b, b_ends in first:
                if a + b in ranks and ranks[a + b] < a_ends and ranks[a + b] <= b_ends:
                    return False
        return True

    def step(self, state: State, byte: int) -> State:
        """The state after one more byte."""
        longest = state
        while longest is not None and longest.place << 8 | byte not in self.places:
            longest = longest.shorter
        place = 0 if longest is None else self.places[longest.place << 8 | byte]
        if place not in self.states:
            shorter = self.start if longest.shorter is None else longest.shorter.steps.get(byte) or self.step(longest.shorter, byte)
            size = self.sizes[place]
            ends = ((size, self.ends[place]),) if self.ends[place] != NOTHING else ()
            self.states[place] = State(place, shorter, ends + shorter.ends, (size,) * self.inner[place] + shorter.open)
        state.steps[byte] = self.states[place]
        return self.states[place]

    def advance(self, state: State, last: list[int], run: bytes) -> State:
        """Read a run of bytes and add the token that ends at each of them to ``last``."""
        neighbours = self.neighbours
        for byte in run:
            state = state.steps.get(byte) or self.step(state, byte)
            for size, token in state.ends:
                pair = last[-size] << 32 | token
                fits = neighbours.get(pair)
                if fits is None:
                    fits = neighbours[pair] = pair < 0 or self.may_follow(last[-size], token)
                if fits:
                    last.append(token)
                    break
        return state

    def read(self, runs: Iterable[bytes]) -> Iterator[list[int]]:
        """After each run of bytes the tokens that have become certain, and at the end the others."""
        state, last = self.start, [NOTHING]  # the last certain token and those that end at each byte after it
        for run in runs:
            state = self.advance(state, last, run)
            same = len(last) - 1
            for size in state.open:  # go back to the last border that all tokenisations have in common
                place = len(last) - 1 - size
                while place != same:
                    if place > same:
                        place -= len(self.tokens[last[place]])
                    else:
                        same -= len(self.tokens[last[same]])
            yield self.path(last, same)
            last = last[same:]
        yield self.path(last, len(last) - 1)

    def path(self, last: list[int], end: int) -> list[int]:
        """Tokens up to a border."""
        found = []
        while end:
            found.append(last[end])
            end -= len(self.tokens[last[end]])
        return found[::-1]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.neighbours) > NEIGHBOURS:
            self.neighbours.clear()
        if len(piece) > RUN_BYTES:
            return list(chain.from_iterable(self.read(piece[i : i + RUN_BYTES] for i in range(0, len(piece), RUN_BYTES))))
        last = [NOTHING]  # nothing has to leave before the end
        self.advance(self.start, last, piece)
        return self.path(last, len(piece))


@lru_cache(maxsize=2)
def tokens_of(vocabulary: bytes) -> dict[int, bytes]:
    """The bytes of each token."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Encoder:
    """A vocabulary with its transducer and the way it splits texts."""

    def __init__(self, vocabulary: bytes, split: str = SPLIT):
        self.ranks = {token: rank for rank, token in tokens_of(vocabulary).items()}
        self.transducer, self.split = Transducer(self.ranks), regex.compile(split)
        self.known: dict[bytes, bytes] = {}

    def tokens(self, piece: bytes) -> bytes:
        """Tokens of a piece of text as 32-bit integers, remembered unless the piece is long."""
        found = self.known.get(piece)
        if found is None:
            found = array("i", self.transducer.encode(piece)).tobytes()
            if len(piece) <= PIECE_BYTES:
                if len(self.known) >= PIECES:
                    self.known.clear()
                self.known[piece] = found
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the texts in order, and their number in each text.
        Each distinct piece is encoded once. Pieces are held in Arrow arrays and
        tokens in flat ones, since an object for each takes many times the text."""
        pieces = [pa.array(self.split.findall(text), pa.large_string()) for text in texts]
        coded = pa.concat_arrays(pieces).dictionary_encode()
        flat, sizes = array("i"), array("i")
        for name in coded.dictionary.cast(pa.large_binary()):
            found = self.tokens(name.as_py())
            flat.frombytes(found)
            sizes.append(len(found) // flat.itemsize)
        flat, sizes, piece = np.array(flat, np.int32), np.array(sizes, np.int64), coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[piece])])
        begins = (np.cumsum(sizes) - sizes)[piece]
        ids = flat[np.repeat(begins - ends[:-1], sizes[piece]) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum([0, *map(len, pieces)])])


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, split: str) -> Encoder:
    return Encoder(vocabulary, split)


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text", keep: list[str] | None = None, split: str = SPLIT) -> DataFrame:
    """Add ``token_ids``, the tokens of each text; special tokens are ordinary text."""

    def compute(block: Block) -> dict[str, object]:
        return {"token_ids": ragged(*_encoder(vocabulary, split).encode(block.strings().to_pylist()))}

    return map_texts(docs, text, "token_ids array<int>", compute, keep, BLOCK_BYTES)


@lru_cache(maxsize=2)
def _token_table(vocabulary: bytes) -> pa.Array:
    """The bytes of each token at the place of its rank; no UTF-8 at the others and at the end."""
    known = tokens_of(vocabulary)
    return pa.array([known.get(rank, b"\xff") for rank in range(max(known, default=-1) + 2)], pa.binary())


def decode_runs(runs: Iterator[bytes]) -> Iterator[str]:
    """Characters of a stream of bytes. One that is cut between two runs comes
    with the later run; bytes that are no UTF-8 give the replacement character."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    yield from map(decoder.decode, runs)
    yield decoder.decode(b"", final=True)


def decode(frame: DataFrame, vocabulary: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text of each row's tokens. Null gives an empty text, an unknown
    id the replacement character."""

    def text_of(tokens: pa.ListScalar) -> tuple[str]:
        table = _token_table(vocabulary)
        ranks = pa.array([], pa.int32()) if tokens.values is None else tokens.values.cast(pa.int32()).fill_null(-1)
        places = np.minimum(ranks.to_numpy().view(np.uint32), len(table) - 1)  # negative ones become large
        runs = (table.take(pa.array(places[i : i + RUN_TOKENS])) for i in range(0, len(places), RUN_TOKENS))
        return ("".join(decode_runs(pc.binary_join(pa.ListArray.from_arrays([0, len(run)], run), b"")[0].as_py() for run in runs)),)

    return map_values(frame, [ids], f"`{into}` string", text_of, arrow=True)
