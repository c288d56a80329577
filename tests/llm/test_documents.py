"""Corpus tools on small made-up texts, held against plain Python versions of what they promise."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import decontamination, languages, licenses, near_duplicates, personal_data, quality, tokens, toxicity
from tessera.llm.words import SLICE_BYTES, hash_words, ngram_sets

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, tile int"


def documents(spark, texts, lang="en", source="s"):
    """Documents with two extra columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x", 1) for i, t in enumerate(texts)], DOCS)


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n))


ODD = [None, "", " \t\n", "one", "été 字 \U0001f600", "!!! ###", "a" * 50_000, "x " * 30_000]


def test_words_and_shingles():
    rng = random.Random(1)
    texts = [*ODD, "One one ONE tWo", *[sentence(rng, rng.randint(0, 30)) for _ in range(50)],
             "word " * (SLICE_BYTES // 3), "y" * (SLICE_BYTES * 2) + " z"]
    words = hash_words(pa.array(texts))
    _, bounds = ngram_sets(words, 5)
    seen = {}
    for i, text in enumerate(texts):
        plain = (text or "").encode().lower().split()
        assert words.counts()[i] == len(plain)
        for word, value in zip(plain, words.hashes[words.bounds[i] : words.bounds[i + 1]]):
            assert seen.setdefault(word, value) == value
        runs = {tuple(plain[k : k + 5]) for k in range(len(plain) - 4)} or ({tuple(plain)} if plain else set())
        assert bounds[i + 1] - bounds[i] == len(runs)
    assert len(set(seen.values())) == len(seen)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 8)  # so that families span several tiles
    rng = random.Random(2)
    texts = [*ODD, "one", "ONE"]
    for _ in range(6):
        base = sentence(rng, rng.randint(40, 120)).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    got = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == components(texts)
    assert [r.n_shingles for r in got] == [len(shingles(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    repeated = near_duplicates.near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string"))
    assert sorted(map(repr, (tuple(r) for r in repeated.collect()))) == ["(1, 1, 1, True)", "(1, 1, 1, True)", "(None, 1, None, True)"]


def test_intersections():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 9000, n).astype(np.uint64)) for n in (1, 50, 4000, 5000, 6000)]
    assert near_duplicates.intersections(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_languages_are_told_apart(spark):
    # Made-up languages: each has its own letters, relatives share most of them.
    rng = random.Random(4)
    letters = {"en": "abcdefgh", "de": "abcdefxy", "fr": "mnopqrst", "es": "mnopqruv"}
    rows = [(i, sentence(rng, 40, letters[lang]), lang, "s", 0, "x", 1) for i, lang in enumerate(list(letters) * 40)]
    train = spark.createDataFrame(rows + [(999, None, "en", "s", 0, "x", 1), (998, "abc", None, "s", 0, "x", 1)], DOCS)
    model = languages.train(train)
    fresh = [(i, sentence(rng, 30, letters[lang]), lang, "s", 0, "x", 1) for i, lang in enumerate(list(letters) * 20)]
    got = languages.identify_languages(spark.createDataFrame(fresh, DOCS), model).orderBy("doc_id").collect()
    assert sum(r.lang_pred == row[2] for r, row in zip(got, fresh)) >= 76 and all(0 <= r.score <= 1 for r in got)
    odd = languages.identify_languages(documents(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, False, True, False, False]
    assert languages.keep_identified(documents(spark, ["12", None, fresh[0][1]]), model).columns == train.columns
    nothing = languages.train(train.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(train, nothing).collect()} == {"und"}


def test_token_counts_are_the_library_s(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rng = random.Random(5)
    parts = ["a", "b ", "  ", "\n", "\t", "\x1c", "!", "'s", "<|endoftext|>", " ", "　", "é", "23", "\r\n", "字", "\U0001f600"]
    texts = [*ODD, *["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(300)]]
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    got = tokens.token_counts(documents(spark, texts), file).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    for text, n in zip(texts[8:], want[8:]):
        assert tokens.count_tokens(library, text, chunk=12, overlap=3) == n


def test_toxicity_learns_and_weighs(spark):
    # Made-up insults; "gloop" and "gloopish" share a stem.
    rng = random.Random(6)
    rows = [(i, f"{sentence(rng, 30)}. You {rng.choice(['gloopa', 'gloopish', 'snarkle'])} {sentence(rng, 9)}." if i % 2 else sentence(rng, 40), i % 2)
            for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn(labelled, labelled)
    assert {stem[:4] for stem in grammar.insults} == {"gloo", "snar"}
    aimed, plain, negated, quoted = (grammar.evidence(t) for t in (
        "you snarkle", "a snarkle", "nobody is a snarkle", "the paper said snarkle"))
    assert aimed > plain > max(negated, quoted) > 0
    got = toxicity.score_toxicity(documents(spark, [*ODD, "You gloopster!", "They kill time"]), grammar).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [0] * len(ODD) + [1, 0]
    assert toxicity.learn(labelled, labelled.limit(0)).insults == {}


def test_insults_are_weighed_per_language(spark):
    # Made-up insults. "snarkle" is one in xx and an everyday word in yy; clean texts quote or negate it, and a few use it.
    rng = random.Random(11)
    rows = [(i, "xx", f"{sentence(rng, 20)}. You snarkle.", 1) for i in range(100)]
    rows += [(100 + i, "xx", f"{sentence(rng, 20)}. {'Nobody is a snarkle' if i < 30 else 'A snarkle' if i < 31 else 'Fine'}.", 0) for i in range(100)]
    rows += [(200 + i, "yy", f"{sentence(rng, 20)} snarkle{' gloopish' * (i % 2)}.", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, lang string, text string, toxic int")
    grammar = toxicity.learn(labelled, labelled)
    assert 0.3 < grammar.insults["snarkle"] < 1 and set(grammar.insults) == {"snarkle", "gloopish"}
    scored = {toxicity.score_toxicity(documents(spark, ["You snarkle"], lang), grammar).first().score for lang in ("xx", "yy", None)}
    assert len(scored) == 1  # a text's language changes nothing


def test_weight_of_threats_is_learned(spark):
    # Made-up threats, all of them in toxic texts.
    rng = random.Random(12)
    rows = [(i, f"{sentence(rng, 20)}. {'They hurt you and they destroy you' if i % 2 else 'They see you and they find you'}.", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn(labelled, labelled)
    assert grammar.threat > 0.9 and grammar.evidence("they kill you") > 1 and grammar.evidence("nobody they kill") == 0


def test_texts_under_one_banner_all_teach(spark):
    # Made-up insult below a banner that every page of a source has.
    rng = random.Random(10)
    banner = "Welcome to the forum of all forums, please read the rules."
    rows = [(i, f"{banner} {sentence(rng, 20)}{' snarkle' * (i % 2)}.", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert {stem[:4] for stem in toxicity.learn(labelled, labelled).insults} == {"snar"}


def test_quality_measures_and_adaptive_limits(spark):
    rng = random.Random(7)
    phrase = sentence(rng, 8)
    texts = [*ODD, f"{phrase} {sentence(rng, 60)} {phrase}", "same line\nsame line\n\n\nother #*", *[sentence(rng, 50) for _ in range(300)],
             *["### ".join(sentence(rng, 50).split()) for _ in range(5)], " ".join(w for w in sentence(rng, 10).split() for _ in range(5))]
    got = quality.quality_verdicts(documents(spark, texts)).orderBy("doc_id").collect()
    for r, text in zip(got, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        inside = {k + d for k, w in enumerate(windows) if len(words) < 1000 and windows.count(w) > 1 for d in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "") and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == (len(inside) if len(words) < 1000 else len(words))
    assert all(r.kept for r in got[10:310]) and not any(r.kept for r in got[310:]) and not any(r.kept for r in got[:8])
    assert quality.quality_verdicts(documents(spark, texts).limit(0)).count() == 0


def test_a_source_full_of_junk_does_not_set_its_own_limit(spark):
    # Deliberately corrupted text, made up for the test: a third of source 0 and most of source 1.
    rng = random.Random(12)
    junk = {(source, k) for source, n in ((0, 80), (1, 200)) for k in range(n)}
    rows = [(240 * source + k, ("###$$$ " if (source, k) in junk else " ").join(sentence(rng, 40).split()), "en", str(source))
            for source in range(10) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality.quality_verdicts(docs).where("not kept").collect()}
    assert dropped == {240 * source + k for source, k in junk}


def test_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (15, 30, 59, 40, 3)] + [None, ""]
    changed = items[2].split()
    changed[30] = "other"
    texts = [*ODD, sentence(rng, 50), f"{sentence(rng, 20)} {items[0].upper()}!! {sentence(rng, 20)}", " ".join(w + "%%%" for w in items[1].split()),
             f"{sentence(rng, 9)} {' '.join(changed)}", f"{sentence(rng, 9)} {' '.join(items[3].split()[:12])}", items[4], f"{items[0]} {items[1]}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(9, 0), (10, 1), (11, 2), (13, 4), (14, 0), (14, 1)]
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} >= {(9, 20, 15), (11, 9, 59), (14, 15, 30)}
    assert decontamination.find_benchmark_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_licenses_are_found(spark):
    rng = random.Random(9)
    mit = licenses.WORDINGS["mit"][1].split()
    texts = [*ODD, f"{sentence(rng, 30)}\nReleased under the MIT License. {sentence(rng, 30)}", "LICENSED UNDER CC BY-NC 4.0!! " * 3,
             " ".join(["Hereby"] + mit[:20] + ["also"] + mit[21:]), "under the license", " ".join(mit[:20])]
    got = {(r.doc_id, r.license): r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert set(got) == {(8, "mit"), (9, "cc-by-nc-4.0"), (10, "mit")}
    assert (got[8, "mit"].first_word, got[8, "mit"].coverage, got[9, "cc-by-nc-4.0"].n_notices) == (30, 1.0, 3)
    assert licenses.align(list("xabcy"), list("abqcz")) == [(1, 0), (2, 1), (3, 3)]


def test_versions_and_variants_of_licenses_are_told_apart(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    notices = {
        "Licensed under the GNU General Public License, version 3": {"gpl-3.0"},
        "This work is licensed under the GNU General Public License, version 2": {"gpl-2.0"},
        "Distributed under the GNU Lesser General Public License v2.1.": {"lgpl-2.1"},
        "Available under version 3 of the GNU Affero General Public License": {"agpl-3.0"},
        "Released under the GPL.": {"gpl"}, "SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2.0"},
        header.format("General Public License", 2): {"gpl-2.0"}, header.format("Lesser General Public License", 3): {"lgpl-3.0"},
        "Licensed under CC BY 4.0": {"cc-by-4.0"}, "Licensed under CC BY-SA 3.0": {"cc-by-sa-3.0"}, "Licensed under CC BY-NC 4.0": {"cc-by-nc-4.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"cc-by-sa-4.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl-2.0"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": {"isc"},
        "Licensed under the Apache License, Version 2.0 or the MIT license": {"apache-2.0", "mit"},
        "Released under the license": set(), "under the terms of the contract, version 2": set(),
    }
    found = licenses.scan_licenses(documents(spark, list(notices))).collect()
    assert [{r.license for r in found if r.doc_id == k} for k in range(len(notices))] == list(notices.values())
    assert all(r.n_notices == 1 for r in found)


# Made-up personal data: reserved domains, test card numbers and invented phone numbers.
PRIVATE = [None, "", "mail a.b@mail.example.com, c@x", "a@b.c_d@e.f x@-.-", "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "1.2.3.4.5.6.7.8 999.1.1.1 é 10.0.0.255",
           "+1 (555) 555-0100 +12 call +49 30 1234567-", "IBAN GB82 WEST 1234 5698 7654 32 and GB83WEST12345698765432", "1" * 30_000, "+1.2.3.4 a+1@b.co", "a" * 30_000]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "card":
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")), "phone": 10 <= len(digits) <= 15}[kind]


def test_personal_data_matches_plain_patterns(spark):
    rng = random.Random(10)
    texts = PRIVATE + ["".join(rng.choices("a@.1 +-2(5", k=60)) for _ in range(300)]
    for r, text in zip(personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect(), texts):
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, (text or "")[:2000] if len(text or "") > 2000 else text or "") if len(text or "") < 2000 and is_valid(kind, m.group())]
        base = [s for *_, s in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), text
        assert set(base) <= set(r.spans.split(",")) | {""}
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(kind) for s in base) for kind in PATTERNS]
        assert r.n_iban == (1 if "IBAN" in (text or "") else 0)
    redacted = {r.doc_id: r.text for r in personal_data.redact(documents(spark, PRIVATE)).collect()}
    assert redacted[0] is None and redacted[2] == "mail [email], c@x" and redacted[4] == "card [card] and 4111-1111-1111-1112"
    assert "[iban]" in redacted[7] and redacted[8] == PRIVATE[8]


def test_account_numbers_end_where_their_country_says(spark):
    # Sample numbers from the public description of the format, not accounts.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    texts = [f"Pay {number}{after}" for number in numbers for after in (" BIC CAIXESBB", " BIC", " EUR 20", ".", "")]
    got = personal_data.redact(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"Pay [iban]{after}" for _ in numbers for after in (" BIC CAIXESBB", " BIC", " EUR 20", ".", "")]


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    for tool in (near_duplicates.near_duplicates, licenses.scan_licenses, personal_data.find_personal_data):
        assert tool(none).count() == 0


@pytest.mark.parametrize("share", [0.2, 0.9])
def test_bounded_sample(spark, share):
    from tessera.llm.learning import bounded_sample
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    counts = dict(bounded_sample(rows, "toxic", "doc_id", int(2000 * share)).groupBy("toxic").count().collect())
    assert counts[1] == pytest.approx(min(400, 2000 * share), rel=0.15) and counts[0] == pytest.approx(2000 * share, rel=0.15)
