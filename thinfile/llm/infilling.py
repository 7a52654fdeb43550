"""Fill-in-the-middle transformation of documents kept as seekable compressed frames.

``pack`` stores a text once, as independent zstandard frames with the numbers
of lines and characters before each. ``rearrange`` cuts the text at two random
line ends and moves the middle to the end: it looks the cuts up by line number,
decompresses only the frames that hold them, and takes all others over as they
are. So other cuts for another epoch cost almost nothing. The joined frames of
a result are an ordinary zstandard file; digests and restored texts stream them,
one frame at a time.

The cuts and the form of a document depend only on its id and the seed, so
reruns agree and repeated rows are treated alike; a null id counts as an empty
one. Null and empty texts, and texts that already hold a marker, stay plain.
Other columns stay; an input column named like a new one is replaced. There is
no shuffle.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.text import map_values

#: Characters per frame.
FRAME_CHARS = 1 << 16
#: What precedes the beginning, the end and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_PACKER, _READER = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def compress(text: str) -> bytes:
    return _PACKER.compress(text.encode())


def decompress(frame: bytes) -> str:
    return _READER.decompress(frame).decode()


Place = tuple[int, int]


class Packed:
    """A text as compressed frames. ``lines`` and ``chars`` count what lies
    before each frame; their last entries are those of the whole text."""

    def __init__(self, frames: list[bytes], lines: list[int], chars: list[int]):
        self.frames, self.lines, self.chars = frames, lines, chars

    @classmethod
    def of(cls, text: str) -> Packed:
        parts = [text[i : i + FRAME_CHARS] for i in range(0, len(text), FRAME_CHARS)]
        lines = [0, *accumulate(part.count("\n") for part in parts)]
        if text and not text.endswith("\n"):
            lines[-1] += 1  # the last line ends with the text
        return cls([compress(part) for part in parts], lines, [0, *accumulate(map(len, parts))])

    def place(self, line: int) -> Place:
        """Frame in which the first ``line`` lines end, and where in its text."""
        if line in (0, self.lines[-1]):
            return (len(self.frames) if line else 0), 0
        at = bisect_left(self.lines, line) - 1
        text, end = decompress(self.frames[at]), 0
        for _ in range(line - self.lines[at]):
            end = text.index("\n", end) + 1
        return at, end

    def chars_before(self, place: Place) -> int:
        return self.chars[place[0]] + place[1]

    def between(self, start: Place, end: Place) -> list[bytes]:
        """Frames of the text between two places. Only cut frames are packed anew."""
        (first, skip), (last, stop) = start, end
        if first == last:
            return [compress(decompress(self.frames[first])[skip:stop])] if skip < stop else []
        whole = self.frames[first:last]
        if skip:
            rest = decompress(whole[0])[skip:]
            whole = ([compress(rest)] if rest else []) + whole[1:]
        return whole + ([compress(decompress(self.frames[last])[:stop])] if stop else [])


def pack(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the texts by ``frames``, the counts ``lines_before`` and
    ``chars_before``, and ``marked``: whether a marker occurs in the text."""

    def frames_of(value: str | None) -> tuple:
        packed = Packed.of(value or "")
        return packed.frames, packed.lines, packed.chars, any(mark in (value or "") for mark in (PREFIX, SUFFIX, MIDDLE))

    return map_values(docs, [text], "frames array<binary>, lines_before array<bigint>, chars_before array<bigint>, marked boolean", frames_of, drop=[text])


def rearrange(packed: DataFrame, key: str = "doc_id", seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Move the middle of ``percent`` in a hundred packed documents to the end.

    Of these, ``suffix_first`` in a hundred begin with the suffix. Adds
    ``n_lines``; ``form``: plain, psm (prefix, suffix, middle) or spm;
    ``prefix_chars`` and ``middle_chars``, null if plain; and ``output``, the
    frames of the new text.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(packed[key].cast("string"), F.lit(""))), 256)
    draws = packed.withColumn("__draws", F.array(*[F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]))

    def output_of(frames: list[bytes], lines: list[int], chars: list[int], marked: bool, draws: list[int]) -> tuple:
        text = Packed(frames, lines, chars)
        n = lines[-1]
        if not frames or marked or draws[2] % 100 >= percent:
            return n, "plain", None, None, frames
        cuts = [text.place(line) for line in sorted((draws[0] % (n + 1), draws[1] % (n + 1)))]
        prefix, middle, suffix = text.between((0, 0), cuts[0]), text.between(*cuts), text.between(cuts[1], (len(frames), 0))
        begin = [compress(PREFIX), *prefix], [compress(SUFFIX), *suffix]
        form, (first, second) = ("spm", begin[::-1]) if draws[3] % 100 < suffix_first else ("psm", begin)
        ends = [text.chars_before(cut) for cut in cuts]
        return n, form, ends[0], ends[1] - ends[0], [*first, *second, compress(MIDDLE), *middle]

    fields = "n_lines bigint, form string, prefix_chars bigint, middle_chars bigint, output array<binary>"
    return map_values(draws, ["frames", "lines_before", "chars_before", "marked", "__draws"], fields, output_of, drop=["frames", "lines_before", "chars_before", "marked", "__draws"])


def restored(output: list[bytes], form: str) -> list[bytes]:
    """Frames of the original text. Markers are frames of their own in the output."""
    if form == "plain":
        return output
    prefix, suffix, middle = (output.index(compress(mark)) for mark in (PREFIX, SUFFIX, MIDDLE))
    if form == "psm":
        return output[prefix + 1 : suffix] + output[middle + 1 :] + output[suffix + 1 : middle]
    return output[prefix + 1 : middle] + output[middle + 1 :] + output[suffix + 1 : prefix]


def stream(frames: list[bytes]) -> Iterator[str]:
    """The text of ordered frames, one frame at a time."""
    return map(decompress, frames)


def digest(frames: list[bytes]) -> str:
    """Hex sha256 of the text of ordered frames."""
    total = hashlib.sha256()
    for text in stream(frames):
        total.update(text.encode())
    return total.hexdigest()


def unpack(rearranged: DataFrame, into: str = "text") -> DataFrame:
    """Replace ``output`` by its text."""
    return map_values(rearranged, ["output"], f"`{into}` string", lambda frames: ("".join(stream(frames)),), drop=["output"])


def with_digests(rearranged: DataFrame) -> DataFrame:
    """Replace ``output`` by ``output_sha256`` and by ``restored_sha256``, the
    digest of the text put back in order, which equals that of the original."""
    return map_values(rearranged, ["output", "form"], "output_sha256 string, restored_sha256 string", lambda frames, form: (digest(frames), digest(restored(frames, form))), drop=["output"])
