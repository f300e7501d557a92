"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import (byte_bpe, embedding_dedup, exact_dedup, jaccard_join, language_id, license_scan, mixing,
                           pii, token_store, toxicity)
from quoteflow.llm.linking import components
from quoteflow.llm.wavelet import WaveletMatrix
from quoteflow.session import run_folder

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, component string"


def table(spark, rows):
    """Documents from (doc_id, text, lang, source)."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts with exact and near copies, nulls, blanks, ties and one very long text."""
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(1, 80)) for _ in range(60)]
    for text in texts[:12]:
        parts = text.split()
        texts.append("  ".join(parts).upper())
        for i in range(0, len(parts), 30):
            parts[i] = "changed"
        texts.append(" ".join(parts))
    long = words(rng, 30_000, 10**6)
    texts += [None, "", " \n\t", None, long, long + " more", "a b", "a b"]
    rows = [(i * 3 % 101 + 101 * (i // 101), t, "en", f"s{i % 4}" if i % 9 else None) for i, t in enumerate(texts)]
    return rows, table(spark, rows).cache()


def smallest_linked(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("size,percent", [(4, 85), (2, 60), (5, 80)])
def test_jaccard_groups(corpus, size, percent):
    rows, docs = corpus
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert links
    want = smallest_linked(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.near_duplicate_groups(docs, size, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_divide_skip_finds_every_partner():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate((rng.choice(base, rng.integers(30, 60), replace=False),
                                      rng.integers(0, 2**63, rng.integers(0, 9), dtype=np.uint64))))
            for _ in range(60)]
    for percent in (50, 70, 85):
        got = {(q, int(p)) for q, found in jaccard_join.divide_skip(sets, range(60), percent, range(60)) for p in found}
        want = {(a, b) for a in range(60) for b in range(60) if a != b
                and 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))}
        assert got == want


def test_components_of_a_long_path(spark):
    ids = random.Random(1).sample(range(1000), 60)
    edges = list(zip(ids, ids[1:])) + [(2000, 2001), (2001, 2000), (5000, 5000)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: min(ids) for i in ids}, 2000: 2000, 2001: 2000}


def test_exact_groups(corpus):
    rows, docs = corpus
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    assert set(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == want


def test_mixing_meets_targets(corpus):
    rows, docs = corpus
    plan = mixing.mixing_plan(docs).collect()
    assert {r.doc_id: r.size for r in plan} == {i: len((t or "").split()) for i, t, *_ in rows}
    largest = {}
    for r in plan:
        assert r.taken == r.copies * r.size <= 3 * r.size and len(r.positions) == r.copies
        assert all(0 <= p <= 1 for p in r.positions)
        largest.setdefault(r.source, []).append(r)
    assert sum({s: g[0].target for s, g in largest.items()}.values()) == pytest.approx(sum(r.size for r in plan))
    for group in largest.values():
        assert group[0].target <= 3 * group[0].source_size
        assert abs(sum(r.taken for r in group) - group[0].target) <= max(r.size for r in group) / 2
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mixing_plan(docs).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_full_sources_hand_on_what_is_left(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(1980 * 2 / 3), None: pytest.approx(1980 / 3)}


# Made-up addresses and numbers.
PRIVATE = ["mail a@b@c.de, x.y+z@mail.example.com_q@r.st end", "from 10.0.0.255 and 1.2.3.256 or 1.2.3.4.5.6.7.8",
           "card 4111 1111-1111 1111 not 4111 1111 1111 1112", "call +49 (30) 1234-5678 or +1 2", "é€😀 a@b.cd 007.1.2.3",
           "9" * 20_000, "a" * 20_000 + "@", None, ""]


def test_protected_values(spark):
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(PRIVATE)])
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in pii.find_personal_data(docs).collect()}

    def digits(m):
        return re.sub("[^0-9]", "", m)

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    for i, text in enumerate(PRIVATE):
        if text and len(text) > 10_000:
            assert got[i] == []
            continue
        want = sorted((m.start(), k, m.end(), kind) for k, (kind, (p, ok)) in enumerate(rules.items())
                      for m in re.finditer(p, text or "") if ok(m[0]))
        assert got[i] == [(kind, a, b) for a, _, b, kind in want]


def test_revealing_words_are_generalised(spark):
    rows = [(i, f"the writer quillon at q@u.il said {i}", None, None) for i in range(4)]
    rows += [(10 + i, f"the writer said {i}", None, None) for i in range(20)]
    clean = {r.doc_id: r.text for r in pii.sanitise(table(spark, rows)).collect()}
    assert clean[0] == "the writer [TERM] at [EMAIL] said 0" and clean[10] == rows[4][1]


def test_words_far_from_a_value_are_generalised_in_every_row(spark):
    filler = "the writer said so " * 60
    rows = [(None if i < 2 else 7, f"q@u.il wrote {i} {filler}quillon", None, None) for i in range(4)]
    rows += [(10 + i, f"{filler}{i}", None, None) for i in range(20)]
    rows += [(40, "quillon alone", None, None)]
    clean = sorted(r.text for r in pii.sanitise(table(spark, rows), most_disclosed=0.7).collect())
    want = [f"[EMAIL] [TERM] {i} {filler}[TERM]" for i in range(4)] + [r[1] for r in rows[4:]]
    assert clean == sorted(want)


def test_revealing_words_match_a_count_by_hand(spark):
    rng, names = random.Random(3), ["anna", "bert", "cleo", "dora", "emil"]
    texts = []
    for i in range(150):
        held = rng.sample(range(5), rng.choice([0, 0, 1, 2]))
        words = [names[v] for v in held if rng.random() < 0.9] + rng.choices(["red", "green", "blue", "anna"], k=5)
        texts.append(" ".join(rng.sample(words, len(words)) + [f"v{v}@x.org" for v in held]))
    texts += texts[:10]
    word = re.compile(r"(?<![^\W_])[^\W\d_]{3,}(?![^\W_])")
    holds = [(set(re.findall(r"v\d@x\.org", t)), set(word.findall(t))) for t in texts]
    total, want = len(texts), []
    for text, (values, words) in zip(texts, holds):
        hidden = set()
        for v in values:
            with_value = sum(v in a for a, _ in holds)
            for w in words:
                together, with_word = sum(v in a and w in b for a, b in holds), sum(w in b for _, b in holds)
                if together >= 3 and math.log2(total * together / with_value / with_word) \
                        >= 0.8 * math.log2(total / with_value):
                    hidden.add(w)
        taken = [m.span() for m in re.finditer(r"v\d@x\.org", text)]
        want.append([m.span() for m in word.finditer(text) if m[0] in hidden
                     and not any(a < m.end() and m.start() < b for a, b in taken)])
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    got = {r.doc_id: [(s.start, s.end) for s in r.terms] for r in pii.find_personal_data(docs).collect()}
    assert any(want) and got == dict(enumerate(want))


def test_a_text_full_of_addresses(spark):
    text = " ".join(f"10.{i % 200}.{i // 200 % 200}.{i % 7}" for i in range(100_000))
    row, = pii.find_personal_data(table(spark, [(1, text, None, None)])).collect()
    assert [(s.start, s.end) for s in row.base] == [m.span() for m in re.finditer(r"\S+", text)]


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 50, 3000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 6).to_bytes())
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    assert matrix.count(7, 100, 2000) == (ids[100:2000] == 7).sum() and matrix.count(64) == 0
    assert [matrix.locate(7, k) for k in (0, 5, 3000)] == [*np.flatnonzero(ids == 7)[[0, 5]], -1]


def test_token_files(spark, corpus):
    from tokenizers import Tokenizer
    rows = corpus[0] + [(900, "x<|endoftext|>y don't\x1cÜİ, ΣΣ x²!", None, None)]
    path = run_folder(spark, "test_tokens")
    token_store.write_token_files(table(spark, rows), path, shard_tokens=500)
    plain = Tokenizer.from_str(token_store.read_tokenizer())
    plain.encode_special_tokens = True
    want, at = [], 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_store.read_token_files(spark, path).collect())) == want


def test_token_encoder_looks_up_each_word_once():
    from tokenizers import Tokenizer

    class Counted(dict):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    texts = [" So it\tGOES, so\u3000it goes.\n" * 200, None, "", "  ", "\u039f\u03a3 \u03bf\u03c3 \u0130t", "so\x85it so\x1cit", "x" * 50]
    encoder = token_store.WordEncoder(token_store.read_tokenizer())
    encoder.encode(texts)
    encoder.known = Counted(encoder.known)
    got = encoder.encode(texts)
    plain = Tokenizer.from_str(token_store.read_tokenizer())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encoder.known.looked_up < 20


def test_wavelet_matrix_of_wide_and_narrow_ids():
    for bits in (1, 16, 17, 20):
        for ids in ([], [0, 0], [(1 << bits) - 1] * 3, [i * 7919 % (1 << bits) for i in range(5000)]):
            stored = WaveletMatrix.from_bytes(WaveletMatrix.build(np.array(ids, np.uint32), bits).to_bytes())
            assert stored.decode().tolist() == ids


def test_byte_bpe_round_trip(corpus):
    import tiktoken
    rows, docs = corpus
    ranks = byte_bpe.read_ranks()
    known = tiktoken.Encoding("t", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks).cache()
    texts = {i: t or "" for i, t, *_ in rows}
    for r in encoded.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(texts[r.doc_id])
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode_documents(encoded, ranks).collect()} == texts
    assert byte_bpe.merge_word(b"ab" * 5000, ranks) == known.encode_ordinary("ab" * 5000)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    toxic = {i: int(i % 4 == 0) for i in range(400)}
    # Made-up insults among neutral words.
    rows = [(i, words(rng, 40) + (" grobbel snarfling" if toxic[i] else ""), None, None) for i in toxic]
    docs = table(spark, rows + [(1000, None, None, None), (1001, "", None, None)])
    labels = spark.createDataFrame([*toxic.items(), (5000, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id % 3 <> 1"), labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(got[i].predicted == toxic[i] for i in toxic if i % 3 == 1)
    assert got[1000].score == got[1001].score == 0 and len(got) == 402
    empty = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert {r.predicted for r in toxicity.score_toxicity(docs, empty).collect()} == {0}


def test_rare_toxic_words_count_in_large_corpora(spark):
    # Made-up insults, each in 4 of 10,000 toxic texts.
    texts = [f"plain words {'insult' + str(i // 4) if i < 10_000 else 'again'}" for i in range(20_000)]
    docs = table(spark, [(i, text, None, None) for i, text in enumerate(texts)])
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") < 10_000).cast("int").alias("toxic"))
    new = table(spark, [(1, "insult7", None, None), (1, "again", None, None), (None, "insult9 insult8", None, None)])
    got = toxicity.score_toxicity(new, toxicity.learn_toxicity(docs, labels)).collect()
    assert sorted((r.doc_id or 0, r.predicted) for r in got) == [(0, 1), (1, 0), (1, 1)]


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["schu", "tzen", "ber"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12)), lang, None)
            for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = table(spark, rows)
    model = language_id.learn_languages(docs.where("doc_id < 80"))
    odd = table(spark, [(900, None, None, None), (901, "123 !", None, None), (902, "x", None, None),
                        (903, "中文" * 40, None, None)])
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs.union(odd), model).collect()}
    assert all(got[i] == lang for i, _, lang, _ in rows)
    assert got[900] == got[901] == "und" and got[902] in syllables
    kept = language_id.drop_undetermined(docs.union(odd), model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(120), 902}


def test_more_languages_than_a_mask_has_bits(spark):
    rng = random.Random(6)
    # Made-up languages, each with letters of its own.
    rows = [(i, " ".join("".join(chr(0x4E00 + 10 * (i % 130) + rng.randrange(10)) for _ in range(3))
                         for _ in range(60)), f"l{i % 130}", None) for i in range(260)]
    docs = table(spark, rows)
    model = language_id.learn_languages(docs)
    assert len(model.languages) == 130
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, model).collect()}
    assert got == {i: lang for i, _, lang, _ in rows}


def test_license_places_and_notices(spark):
    notice = next(iter(license_scan.NOTICES))
    rows = [(0, "Released under the MIT\nLicense, under the mit license"), (1, "CC-BY-NC cc by nc by"), (2, None),
            (3, notice.replace(" free", "").upper() + " " + "filler " * 50), (4, "the license of the software is free"),
            (5, "under under the mit license version 2")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, [(*r, None, None) for r in rows])).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 1, 5, "mit")
    assert (got[1].n_base, got[1].last_word, got[1].labels) == (2, 3, "cc-by-nc")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert got[3].base_labels == "" and got[3].labels == "mit" and 0.8 <= got[3].score < 1
    assert got[4].labels == "" and (got[5].n_base, got[5].first_word) == (1, 1)


def test_published_notices(spark):
    """Notices as they are published, and relatives that must not be taken for them."""
    texts = {
        "gpl": """# This program is free software: you can redistribute it and/or modify
            # it under the terms of the GNU General Public License as published by
            # the Free Software Foundation, either version 3 of the License, or
            # (at your option) any later version.""",
        "cc-by-nc": "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
        "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met:""",
        "": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        " ": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "  ": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
            Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
            License, or (at your option) any later version."""}
    docs = table(spark, [(i, f"intro words {text} and more", None, None) for i, text in enumerate(texts.values())])
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert got == {i: label.strip() for i, label in enumerate(texts)}


def test_embedding_groups(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(40, 24))
    rows = [(i, (base[i % 40] + rng.normal(size=24) * 0.1 * (i >= 40)).tolist(), i % 40 % 3) for i in range(600)]
    rows += [(700, None, 1), (701, [0.0] * 24, 1), (702, [None, 1.0], 1), (703, [float("nan")] * 24, 1),
             (704, base[0].tolist(), None), (705, [1.0, 2.0], 1), (706, [], 1)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array([v for _, v, _ in rows[:600]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([x for *_, x in rows[:600]])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(600))
    assert near.sum() > 0 and all(got[i].n_links <= near[i].sum() for i in range(600))
    assert found >= 0.9 * near.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, *_ in rows[600:])


def test_buckets_of_embeddings_stay_small():
    """With ten times the vectors, each is still compared with few; pairs at the threshold share a bucket."""
    rng, shares = np.random.default_rng(4), []
    for n in (2000, 20_000):
        vectors = rng.normal(size=(n, 64))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        hashes = embedding_dedup.hash_count(64, n)
        keys = embedding_dedup.bucket_keys(vectors, np.zeros(n), hashes)
        sizes = np.unique(keys, return_counts=True)[1]
        shares.append((sizes * (sizes - 1)).sum() / (n * (n - 1)))
        aside = rng.normal(size=(n, 64))
        aside -= (aside * vectors).sum(1)[:, None] * vectors
        near = 0.98 * vectors + (1 - 0.98 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1)[:, None]
        assert (keys == embedding_dedup.bucket_keys(near, np.zeros(n), hashes)).any(1).mean() > 0.99
    assert shares[1] <= shares[0] < 0.001


def test_large_buckets_of_embeddings_count_each_link_once(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack([np.ones((700, 16)) + rng.normal(size=(700, 16)) * 0.12, rng.normal(size=(100, 16))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = (units @ units.T >= 0.98).sum(1) - 1
    assert all(got[i] <= want[i] for i in got) and sum(got.values()) >= 0.999 * want.sum() > 100_000


def test_empty_tables(spark):
    none = table(spark, [])
    path = run_folder(spark, "test_tokens")
    token_store.write_token_files(none, path)
    results = [jaccard_join.near_duplicate_groups(none), exact_dedup.duplicate_groups(none), mixing.mixing_plan(none),
               pii.find_personal_data(none), byte_bpe.encode_documents(none), license_scan.scan_licenses(none),
               token_store.read_token_files(spark, path),
               language_id.predict_languages(none, language_id.learn_languages(none)),
               embedding_dedup.near_duplicate_vectors(
                   spark.createDataFrame([], "vec_id long, embedding array<double>, label int"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_columns_and_decides(spark, odd_dir):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), corpus_pipeline.saved(stage(spark, docs, odd_dir), "test")
        assert docs.columns == columns and 0.5 * before < docs.count() <= 1.5 * before, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).where(F.col("n_tokens") > 0).count() == docs.count()
