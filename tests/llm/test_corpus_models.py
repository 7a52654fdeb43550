from __future__ import annotations

import collections
import math

import numpy as np
import pytest
import xxhash
from corpus_rows import WORD, frame, lower, odd_rows, prose
from pyspark.sql import functions as F

from thinfile.functions.components import connected_components
from thinfile.llm import fluency, language_id, lm_scoring, mixing, simhash, url_rules
from thinfile.llm.text import Block


def fingerprint(text: str | None) -> int:
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes: list, linked) -> dict:
    group = {n: {n} for n in nodes}
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b) and group[a] is not group[b]:
                group[a] |= group[b]
                for n in group[b]:
                    group[n] = group[a]
    return {n: min(group[n]) for n in nodes}


def test_near_duplicates_equal_all_pairs(spark):
    rows = [r for r in odd_rows() if r[0] is not None and r[0] != 6]
    for g in range(4):
        words = prose(90 + g, 400).split()
        for i in range(8):  # copies that drift apart word by word
            rows.append((100 * (g + 1) + i, " ".join(words[: 400 - 3 * i]), "en", "a", 1))
    got = {r.doc_id: r for r in simhash.group_duplicates(frame(spark, rows)).collect()}
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    want = roots(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    kept = sorted(r.doc_id for r in simhash.drop_duplicates(frame(spark, rows + rows[-3:])).collect())
    assert kept == sorted(set(want.values()))


def test_rows_without_an_id_stay(spark):
    rows = odd_rows()
    assert simhash.drop_duplicates(frame(spark, rows)).where("doc_id is null").count() == 1
    assert simhash.group_duplicates(frame(spark, rows)).count() == len(rows)
    assert simhash.drop_duplicates(frame(spark, [])).count() == 0


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 20)
    pick = np.random.default_rng(3)
    prints = {0}
    while len(prints) < 300:  # one wide cloud around zero
        prints.add(sum(1 << int(b) for b in set(pick.integers(0, 40, 4))))
    links = simhash.link(spark.createDataFrame([(p,) for p in prints], "fp long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = roots(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, prose(i, 20 + i % 50), "en", ("a", "b", "c", None)[min(3, i % 9 // 2)], 1) for i in range(900)] + [(5000, None, "en", "a", 1), (5001, "", "en", "zero", 0)]
    docs = frame(spark, rows).withColumn("size", F.lit("clash"))
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(mixing.mix(docs.repartition(7)).collect(), key=str)
    sizes = collections.Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, free = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while over := [s for s in order if s not in target and free * weight[s] / sum(weight[x] for x in order if x not in target) > 2 * sizes[s]]:
        for s in over:
            target[s] = 2 * sizes[s]
        free = 1.5 * sum(sizes.values()) - sum(target.values())
    level = free / sum(weight[x] for x in order if x not in target)
    target |= {s: level * weight[s] for s in order if s not in target}
    taken = collections.Counter()
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 40 for s in order)
    assert mixing.mix(frame(spark, [])).count() == 0


def test_mix_keeps_columns_with_names_of_its_own_terms(spark):
    docs = frame(spark, [(i, prose(i, 30), "en", "a", 1) for i in range(20)])
    names = ["quality", "epochs", "least_key", "budget"]
    got = mixing.mix(docs.withColumns({c: F.lit(c) for c in names}))
    assert {tuple(r) for r in got.select(names).collect()} == {tuple(names)}
    assert sorted(got.select("doc_id", "taken").collect()) == sorted(mixing.mix(docs).select("doc_id", "taken").collect())


def test_better_documents_are_drawn_more_often(spark):
    clean = [(i, prose(i, 50), "en", "b", 1) for i in range(400)]
    marked = [(1000 + i, " ".join(w + "%%%%%" for w in prose(i, 50).split()), "en", "b", 1) for i in range(400)]
    got = mixing.mix(frame(spark, clean + marked))  # one source: each document once, and half of the words again
    copies = {r.clean: r.n for r in got.groupBy((F.col("doc_id") < 1000).alias("clean")).agg(F.sum("copies").alias("n")).collect()}
    assert copies[True] - 400 > 1.2 * (copies[False] - 400)


def test_scores_equal_word_frequencies_and_the_model_beats_letters(spark):
    rows = [(i, prose(i, 120, 3000), "en", "a", 1) for i in range(10, 610)] + odd_rows()
    learn = F.col("doc_id") % 5 != 0
    got = lm_scoring.score_texts(frame(spark, rows), learn).collect()
    tokens = lambda text: [*WORD.findall(lower(text)), None]
    counts = collections.Counter(t for r in rows if r[0] is None or r[0] % 5 for t in tokens(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    want = collections.Counter((r[0], len(tokens(r[1])), sum(counts[t] > 0 for t in tokens(r[1])), total) for r in rows)
    assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got) == want
    texts = {r[0]: r[1] for r in rows}
    held = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0]
    for r in held:
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens(texts[r.doc_id])))
    letters = collections.Counter("".join(lower(texts[r.doc_id]) + " " for r in held).encode())
    alone = -sum(n * math.log10(n / letters.total()) for n in letters.values())
    assert -sum(r.score for r in held) < 0.6 * alone  # half the cost of coding letter by letter
    assert all(0 < r.bits_per_byte < 8 for r in held)
    assert lm_scoring.score_texts(frame(spark, []), learn).count() == 0


def test_all_training_texts_teach_the_model_in_any_order(spark):
    rows = [(i, prose(i, 60, 50 + i), "en", "a", 1) for i in range(500)]
    score = lambda some: {r.doc_id: r.score for r in lm_scoring.score_texts(frame(spark, some), F.lit(True)).collect()}
    assert score(rows[::-1]) == pytest.approx(score(rows), rel=1e-6)


def test_token_probabilities_sum_to_one_over_all_codes():
    from thinfile.llm.context_mixing import Code

    code = Code(np.arange(256))
    assert sum(2.0**-n for n in code.lengths.tolist()) == 1.0


def test_fluency_keeps_prose_and_drops_noise(spark):
    good = [(i, prose(i, 100), "en", "a", 1) for i in range(200)]
    noise = [(1000 + i, "".join(np.random.default_rng(i).choice(list("XQ#%0123456789 "), 500)), "en", "a", 1) for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    got = {r.doc_id: r.kept for r in fluency.judge(frame(spark, good + noise + odd_rows()[:3]), trusted).collect() if r.doc_id is not None and r.doc_id not in (1, 2, 3)}
    assert sum(got[i] for i in got if i < 1000) >= 190 and not any(got[i] for i in got if i >= 1000)
    assert fluency.judge(frame(spark, good), trusted.where("false")).where("kept").count() == 200


def test_word_model_equals_plain_counting(spark):
    texts = [prose(i, 60, 30) for i in range(40)] + ["", None, "once only"]
    model = fluency.fit_words(frame(spark, [(i, t, "en", "a", 1) for i, t in enumerate(texts)]))
    seen = collections.Counter(w for t in texts for w in WORD.findall(lower(t)))
    name = lambda w: w if seen[w] > 1 else "?"
    pairs = collections.Counter(p for t in texts for ws in [["|", *map(name, WORD.findall(lower(t))), "|"]] for p in zip(ws, ws[1:]))
    words = sorted({w for p in pairs for w in p})

    def estimate(counts):
        n = [sum(c == k for c in counts.values()) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        off = [min(k, max(0.1 * k, k - (k + 1) * y * n[k + 1] / max(1, n[k]))) for k in (1, 2, 3)]
        total, left = collections.Counter(), collections.Counter()
        for (a, _), c in counts.items():
            total[a] += c
            left[a] += off[min(c, 3) - 1]
        return {(a, b): (c - off[min(c, 3) - 1]) / total[a] for (a, b), c in counts.items()}, {a: left[a] / total[a] for a in total}

    single, rest = estimate(collections.Counter(("", b) for _, b in pairs))
    share, back = estimate(pairs)
    hashes = {w: fluency.Block.of([w]).hashes(np.array([0]), np.array([len(w.encode())])).view(np.int64)[0] for w in words}
    number = {w: {"?": 0, "|": model.size - 1}.get(w, 1 + int(np.searchsorted(model.hashes, hashes[w]))) for w in words}
    for a in words:
        logs = model.log_probabilities(np.full(len(words), number[a]), np.array([number[b] for b in words]))
        alone = [single.get(("", b), 0) + rest[""] / model.size for b in words]
        assert np.exp(logs) == pytest.approx([share.get((a, b), 0) + back[a] * p for b, p in zip(words, alone)])
        assert np.exp(model.log_probabilities(np.full(model.size, number[a]), np.arange(model.size))).sum() == pytest.approx(1)


def test_words_in_random_order_are_less_fluent(spark):
    # made-up grammar: every word has three likely successors
    pick = np.random.default_rng(11)
    names = prose(5, 4000, 300).split()
    names = sorted(set(names))
    follow = {w: pick.choice(names, 3) for w in names}

    def sentence(n):
        words = [names[0]]
        while len(words) < n:
            words.append(str(pick.choice(follow[words[-1]]) if pick.random() < 0.9 else pick.choice(names)))
        return words

    good = [sentence(150) for _ in range(400)]
    rows = [(i, " ".join(w), "en", "a", 1) for i, w in enumerate(good)] + [(1000 + i, " ".join(pick.permutation(w)), "en", "a", 1) for i, w in enumerate(good)]
    trusted = spark.createDataFrame([(i,) for i in range(300)], "doc_id long")
    kept = {r.doc_id for r in fluency.judge(frame(spark, rows), trusted).where("kept").collect()}
    assert sum(i in kept for i in range(300, 400)) >= 95 and sum(i >= 1000 for i in kept) <= 4


def test_gram_model_is_a_distribution(spark):
    counts = fluency.count_grams(frame(spark, [(1, prose(1, 500), "en", "a", 1)]))
    p = np.exp(fluency.log_probabilities(counts.checkpoint()).astype(float)).reshape(-1, 128)
    assert np.allclose(p.sum(axis=1), 1, atol=1e-3)


def test_language_uses_every_kind_of_evidence(spark):
    german, english = "der die das und ist nicht ein eine mit für auf ", "the and that was with for not from this have "
    labelled = frame(spark, [(1, german * 50, "de", "a", 1), (2, english * 50, "en", "a", 1), (3, None, "en", "a", 1), (4, "x", None, "a", 1)])
    page = lambda text, lang="": f"<html{lang}><script>var the = 1</script><p>{text}</p></html>"
    rows = [(i, f"http://a.seite.de/{i}", page(german * 3, " lang='de'")) for i in range(20)] + [(50 + i, f"http://b.site.com/{i}", page(english * 3, ' lang="en"')) for i in range(20)]
    rows += [(100, "http://a.seite.de/x", page("")), (101, None, page("", " lang=de")), (102, "http://c.neu.de/", None), (103, None, None), (104, "http://a.seite.de/y", page(english * 5)), (104, "http://a.seite.de/y", page(english * 5))]
    got = {r.page_id: r for r in language_id.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), labelled).collect()}
    assert len(got) == 45 and all(got[i].lang == "de" for i in (*range(20), 100, 101, 102))
    assert all(got[i].lang == "en" for i in (*range(50, 70), 104)) and got[103].text_lang is None and got[100].text_lang is None
    assert all(0 < r.probability <= 1 for r in got.values())
    assert language_id.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), labelled.where("false")).where("lang is null").count() == 46


def test_declared_language_is_found_behind_a_long_comment(spark):
    page = f"<!-- {'note ' * 2000} --><html lang='de'><p>Text</p></html>"
    pages = spark.createDataFrame([(1, "http://a.site.com/", page)], "page_id long, url string, html string")
    assert language_id.identify(pages, frame(spark, [(1, "der die das", "de", "a", 1)])).first().declared_lang == "de"


def test_markup_that_nothing_closes():
    hidden = ["<!-- " * 100_000, "<" * 100_000, "<script>" * 50_000]
    pages = Block.of([f"<p>Seen</p> {text}" for text in hidden])
    assert [t.split()[0] for t in language_id.visible(pages).strings().to_pylist()] == ["seen"] * 3


SITES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def test_listed_sites_and_mined_combinations(spark):
    # casino pages are unwanted only together with the path "win"
    labelled = [(f"http://casino{k}.example.com/{'win' if i % 2 else 'news'}/{i}", i % 2 == 1) for k in ("", "-x") for i in range(60)] + [(f"http://good{i}.example.com/win/", False) for i in range(60)]
    rows = [
        (1, "http://A.Example.NET/en/x?q", "example.net/en/", "allow"),
        (2, "ftp://b.net", None, "allow"),
        (3, "http://b.net/", "net/", "block"),
        (4, "http://example.com/de/1", "example.com/de/", "block"),
        (5, "http://badexample.com/de/1", None, "allow"),
        (6, "http://casino.example.com/win/5", None, "block"),
        (7, "http://casino.example.com/news/5", None, "allow"),
        (8, None, None, "allow"),
        (9, "no address", None, "allow"),
        (9, "no address", None, "allow"),
    ]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    got = url_rules.judge(pages, spark.createDataFrame(labelled, "url string, unwanted boolean"), SITES).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in got) == sorted((r[0], r[2] or "", r[3]) for r in rows)
    one = next(r for r in got if r.page_id == 1)
    assert (one.host, one.path) == ("a.example.net", "/en/x")
    none = spark.createDataFrame([], "url string, unwanted boolean")
    assert url_rules.judge(pages, none, SITES).count() == len(rows)


def test_a_site_is_blocked_however_many_other_pages_are_labelled(spark):
    # 25 unwanted pages of one site, and 25 of another that has good pages elsewhere
    bad = [(f"http://casino.example.com/{i}", True) for i in range(25)] + [(f"http://mixed.example.com/win/{i}", True) for i in range(25)]
    good = [(f"http://mixed.example.com/news/{i}", False) for i in range(25)]
    many = spark.range(40_000).select(F.concat(F.lit("http://good.example.com/win/"), "id").alias("url"), F.lit(False).alias("unwanted"))
    labelled = spark.createDataFrame(bad + good, "url string, unwanted boolean").union(many)
    pages = spark.createDataFrame([(1, "http://casino.example.com/x"), (2, "http://mixed.example.com/win/x"), (3, "http://mixed.example.com/news/x"), (4, "http://good.example.com/win/x")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge(pages, labelled, ()).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow"}
