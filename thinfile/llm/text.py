"""Vectorised work on whole texts inside Arrow tasks.

A batch of documents is cut into blocks of about a megabyte. A block is one
flat byte array with document offsets, so word boundaries, hashes and counts
are numpy operations over all its documents at once. Texts are never cut: a
document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
#: Rows whose values are Python objects at the same time.
ROWS = 1000
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Bytes of words that end at white space.
WORD_BYTES = ~byte_set(WHITE_SPACE)
#: A-Z to a-z, every other byte to itself.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    tables = []
    for factor in (base, inverse):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Block:
    """Documents as one byte array; ``offsets`` has one entry more than there are documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: list[str | None]) -> Block:
        raw = [(t or "").encode() for t in texts]
        return cls(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))

    def strings(self) -> pa.Array:
        return pa.StringArray.from_buffers(len(self), pa.py_buffer(self.offsets.astype(np.int32)), pa.py_buffer(self.data))

    def take(self, keep: np.ndarray) -> Block:
        """The block with only the documents that ``keep`` marks."""
        if keep.all():
            return self
        sizes = np.diff(self.offsets)
        return Block(self.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))

    def lowered(self) -> Block:
        return Block(LOWER[self.data], self.offsets)

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """Marked bytes of each document."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, member: np.ndarray) -> Words:
        """Longest runs of bytes of ``member`` that lie within a document."""
        inside = member[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = self.offsets[:-1][np.diff(self.offsets) > 0]
        before[filled] = False
        after[filled[1:] - 1] = False
        return Words(self, np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span's bytes: differences of one running polynomial sum."""
        size = 1 << max(20, int(len(self.data)).bit_length())
        powers, inverse = _powers(size)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_codes()[self.data] * powers[: len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * inverse[starts])


class Words:
    """Word spans of a block; ``offsets`` are word positions at which documents begin."""

    def __init__(self, block: Block, starts: np.ndarray, ends: np.ndarray):
        self.block, self.starts, self.ends = block, starts, ends
        self.offsets = np.searchsorted(starts, block.offsets)
        self.counts = np.diff(self.offsets)
        self.doc = np.repeat(np.arange(len(block)), self.counts)

    def hashes(self) -> np.ndarray:
        return self.block.hashes(self.starts, self.ends)

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows of ``n`` words within a document."""
        if len(hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.doc[: len(hashes) - n + 1] == self.doc[n - 1 :])
        total = np.zeros(len(at), np.uint64)
        for k in range(n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k]
        return at, mix(total)


def repeats(doc: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of entries whose key occurs more than once in their document, and
    of entries that are not the first in the sort order among their equals."""
    own = mix(keys + doc.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(own)
    same = np.zeros(len(own), bool)
    same[1:] = own[order[1:]] == own[order[:-1]]
    later, often = np.zeros_like(same), np.zeros_like(same)
    later[order] = same
    same[:-1] |= same[1:]
    often[order] = same
    return often, later


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, Block]]:
    """Cut a text column into blocks of about ``size`` bytes. Null is an empty text."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield slice(first, last), Block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def map_texts(docs: DataFrame, text: str, fields: str, compute: Callable[[Block], dict[str, object]], keep: list[str] | None = None, size: int = BLOCK_BYTES) -> DataFrame:
    """Add columns that ``compute`` derives from each block of texts.

    ``keep`` names the input columns to return (default: all). Of columns
    whose name equals a new one, the new one stays. There is no shuffle.
    """
    new = StructType.fromDDL(fields)
    names = [f.name for f in new]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    source = docs.select(*[_column(docs, c) for c in kept], _column(docs, text).cast("string").alias("__text"))
    schema = StructType([*source.select(*[_column(source, c) for c in kept]).schema, *new])

    types = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("__text"))
            for rows, block in blocks(column, size):  # what is made of a block leaves before the next one
                made = compute(block)
                yield pa.RecordBatch.from_arrays([batch.column(i)[rows] for i in range(len(kept))] + [_array(made[f.name], f.type) for f in types], names=[*kept, *names])

    return source.mapInArrow(run, schema)


def flat_map_texts(docs: DataFrame, text: str, others: list[str], fields: str, compute: Callable[..., dict[str, object]], size: int = BLOCK_BYTES) -> DataFrame:
    """Rows that ``compute`` makes of each block of texts, any number of them.

    ``compute`` gets the block and, as numpy arrays, its values of the columns
    ``others``.
    """
    source = docs.select(_column(docs, text).cast("string").alias("__text"), *[_column(docs, c) for c in others])
    types = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch.column(0), size):
                values = [batch.column(i + 1)[rows].to_numpy(zero_copy_only=False) for i in range(len(others))]
                made = compute(block, *values)
                yield pa.RecordBatch.from_arrays([_array(made[f.name], f.type) for f in types], names=[f.name for f in types])

    return source.mapInArrow(run, fields)


def map_values(frame: DataFrame, inputs: list[str], fields: str, compute: Callable[..., tuple], drop: list[str] | None = None, arrow: bool = False) -> DataFrame:
    """Add columns that ``compute`` makes of each row's values of ``inputs``.

    Of columns whose name equals a new one, the new one stays; ``drop`` names
    inputs that are not returned. With ``arrow`` the values are Arrow scalars,
    which spares long arrays an object for each element. There is no shuffle.
    """
    new = StructType.fromDDL(fields)
    names = [f.name for f in new]
    kept = [c for c in frame.columns if c not in {*names, *(drop or [])}]
    source = frame.select(*[_column(frame, c) for c in kept], *[_column(frame, c).alias(f"__in{i}") for i, c in enumerate(inputs)])
    schema = StructType([*source.select(*[_column(source, c) for c in kept]).schema, *new])
    types = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[at : at + ROWS] for whole in batches for at in range(0, whole.num_rows, ROWS)):
            values = [batch.column(len(kept) + i) for i in range(len(inputs))]
            rows = [compute(*(row if arrow else (v.as_py() for v in row))) for row in zip(*values)]
            made = [pa.array([r[i] for r in rows], t.type) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + made, names=[*kept, *names])

    return source.mapInArrow(run, schema)


def ragged(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One list for each document, from all its values in order."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def _array(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _column(frame: DataFrame, name: str):
    return frame["`" + name.replace("`", "``") + "`"]
