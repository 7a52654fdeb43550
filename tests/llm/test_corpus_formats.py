"""Tokens, infilling and manifests against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest
import tiktoken
import zstandard
from corpus_rows import frame, odd_rows, prose
from pyspark.sql import functions as F

from thinfile.llm import byte_pairs, infilling, manifest
from thinfile.llm.text import map_texts

NASTY = ["", " ", "\n\n \t x", "aaaaaaaaaaaaaaaa", "don't we'll 'S", "日本語テキスト 👩‍👩‍👧 ñ é", "<|endoftext|>", "\x1c\x85  　a", "0123456789" * 30, "=" * 300, "ab" * 2000]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def plain_encoder(vocabulary):
    ranks = byte_pairs.Encoder(vocabulary).ranks
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_transducer_equals_merging(vocabulary, plain_encoder, monkeypatch):
    monkeypatch.setattr(byte_pairs, "NEIGHBOURS", 500)  # forgets many times
    monkeypatch.setattr(byte_pairs, "RUN_BYTES", 16)
    encoder, pick = byte_pairs.Encoder(vocabulary), random.Random(5)
    tokens = [t.decode(errors="ignore") for t in pick.sample(sorted(encoder.ranks), 3000)]
    texts = NASTY + ["".join(pick.choices(tokens, k=6)) for _ in range(2000)]
    texts += ["".join(pick.choices("abcdehlnorst", k=25)) for _ in range(500)] + ["".join(map(chr, pick.choices(range(32, 0xD000), k=20))) for _ in range(300)]
    for some in itertools.batched(texts, 100):
        ids, counts = encoder.encode(list(some))
        wanted = [plain_encoder.encode_ordinary(text) for text in some]
        assert counts.tolist() == list(map(len, wanted))
        assert ids.tolist() == list(itertools.chain.from_iterable(wanted))


def test_tokens_leave_after_bounded_lookahead(vocabulary, plain_encoder):
    transducer = byte_pairs.Encoder(vocabulary).transducer
    text = prose(3, 400).replace(" ", "")
    longest, sent, ids = max(map(len, transducer.ranks)), 0, []
    for n, sure in enumerate(transducer.read(text[i : i + 1].encode() for i in range(len(text))), 1):
        sent += sum(len(transducer.tokens[token]) for token in sure)
        ids += sure
        assert n - sent <= 2 * longest
    assert ids == plain_encoder.encode_ordinary(text)


def test_tokens_decode_to_the_same_texts(spark, vocabulary, plain_encoder):
    rows = odd_rows() + [(100 + i, t, None, None, None) for i, t in enumerate(NASTY)]
    docs = frame(spark, rows).withColumn("token_ids", F.lit("replaced")).withColumn("decoded", F.lit(1))
    got = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect()
    assert sorted((str(r.doc_id), r.token_ids, r.decoded) for r in got) == sorted((str(r[0]), plain_encoder.encode_ordinary(r[1] or ""), r[1] or "") for r in rows)
    assert byte_pairs.encode(frame(spark, []), vocabulary).count() == 0


def test_memory_does_not_grow_with_the_rows_of_a_batch(spark):
    def compute(block):
        return {"held": [pa.total_allocated_bytes()], "made": pa.array([bytes(1 << 20)])}

    docs = frame(spark, [(i, "text", None, None, None) for i in range(64)]).coalesce(1)
    made = map_texts(docs, "text", "held long, made binary", compute, ["doc_id"], size=1)
    assert made.select("doc_id").distinct().count() == 64
    assert made.agg(F.max("held")).first()[0] < 16 << 20


def test_characters_cut_between_runs(spark, vocabulary):
    raw = "é日👧x".encode()
    for cuts in itertools.combinations(range(1, len(raw)), 3):
        runs = [raw[a:b] for a, b in zip((0, *cuts), (*cuts, None))]
        assert "".join(byte_pairs.decode_runs(runs)) == raw.decode()
    broken = spark.createDataFrame([([10**6],), (None,), ([],)], "token_ids array<int>")
    assert [r.decoded for r in byte_pairs.decode(broken, vocabulary).collect()] == ["�", "", ""]


def rearranged(key: int | None, text: str) -> tuple[str, str]:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return "plain", text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    return ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_infilling_equals_plain_cutting(spark, monkeypatch):
    pick = random.Random(2)
    texts = ["\n", "\n\n\n", "a", "a\n", "one <S> two\n", "<\nS>", "é\nü"] + ["".join(pick.choices("ab\né<SP>M", k=pick.randrange(90))) for _ in range(400)]
    rows = odd_rows() + [(1000 + i, t, None, None, None) for i, t in enumerate(texts)]
    for size in (7, 1 << 16):
        monkeypatch.setattr(infilling, "FRAME_CHARS", size)
        for row in rows:  # every cut of every text, with frames of a few characters
            text, lines = infilling.Packed.of(row[1] or ""), re.findall(r"[^\n]*\n|[^\n]+", row[1] or "")
            for n in range(len(lines) + 1) if len(lines) < 40 else ():
                assert "".join(infilling.stream(text.between((0, 0), text.place(n)))) == "".join(lines[:n])
                assert "".join(infilling.stream(text.between(text.place(n), (len(text.frames), 0)))) == "".join(lines[n:])
                assert text.chars_before(text.place(n)) == len("".join(lines[:n]))
    result = infilling.rearrange(infilling.pack(frame(spark, rows).withColumn("frames", F.lit(3))))
    read = infilling.unpack(result).join(infilling.with_digests(result).select("doc_id", "output_sha256", "restored_sha256").distinct(), "doc_id")
    wanted = {r[0]: (*rearranged(r[0], r[1] or ""), sha(r[1] or "")) for r in rows}
    got = {r.doc_id: (r.form, r.text, r.restored_sha256) for r in read.collect()}
    assert got == {k: v for k, v in wanted.items() if k is not None}
    assert all(r.output_sha256 == sha(r.text) for r in read.collect())


def test_output_is_a_zstandard_file(spark):
    text = "".join(f"line {i}\n" for i in range(30_000))
    output = infilling.rearrange(infilling.pack(frame(spark, [(1, text, None, None, None)]))).first().output
    assert len(output) > 6
    with zstandard.ZstdDecompressor().stream_reader(b"".join(output), read_across_frames=True) as file:
        assert file.read().decode() == rearranged(1, text)[1]


def test_few_documents_are_rearranged_when_asked(spark):
    packed = infilling.pack(frame(spark, [(i, "a\nb\nc", None, None, None) for i in range(400)]))
    forms = [r.form for r in infilling.rearrange(packed, percent=30, suffix_first=0).collect()]
    assert set(forms) == {"plain", "psm"} and 80 < forms.count("psm") < 160


def plain_tree(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


@pytest.mark.parametrize("sizes", [(1, 2, 3, 81, 82), (250, 7000), (1,)])
def test_manifest_equals_plain_trees(spark, tmp_path, sizes):
    rows = [(None if g == 0 else f"s{g}", i // 2 or None, sha(f"{g} {i // 4}"), f"x{i // 4}") for g, n in enumerate(sizes) for i in range(n)]
    proofs = manifest.build(spark.createDataFrame(rows, "source string, doc_id long, digest string, tree string"), str(tmp_path / "manifest")).withColumn("folded", manifest.fold(F.col("digest"), F.col("proof")))
    groups = {}
    for source, key, digest, _ in sorted(rows, key=lambda r: (r[0] or "", r[1] or 0, r[2])):
        groups.setdefault(source, []).append(digest)
    tops = {source: plain_tree(leaves)[-1][0] for source, leaves in groups.items()}
    root = plain_tree(list(tops.values()))[-1][0]
    got = proofs.collect()
    assert sorted((str(r.source), str(r.doc_id), r.digest, r.tree) for r in got) == sorted((str(a), str(b), c, d) for a, b, c, d in rows)
    assert all((r.group_root, r.root, r.folded) == (tops[r.source], root, root) for r in got)


def test_a_changed_row_does_not_verify(spark, tmp_path):
    docs = frame(spark, odd_rows()).withColumn("digest", manifest.row_digest([F.col("doc_id"), F.col("text")]))
    proofs = manifest.build(docs.select("source", "doc_id", "digest", "text"), str(tmp_path / "manifest"))
    changed = manifest.row_digest([F.col("doc_id"), F.concat(F.coalesce("text", F.lit("")), F.lit("."))])
    assert proofs.where(manifest.fold(changed, F.col("proof")) == F.col("root")).count() == 0
    assert proofs.where(manifest.fold(F.col("digest"), F.col("proof")) == F.col("root")).count() == len(odd_rows())
    assert manifest.build(docs.select("source", "doc_id", "digest").where("false"), str(tmp_path / "none")).count() == 0
