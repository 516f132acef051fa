"""Corpus operators against brute-force versions on small made-up texts, with odd rows among them."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
from conftest import duck
from helpers import assert_same

from leaguecast.llm import (decontaminate, exact_dedup, licenses, near_dedup, personal_data, piece_codec, repeated_passages,
                            token_counts, toxicity, url_filter)
from leaguecast.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, score double"


@pytest.fixture(scope="module", autouse=True)
def _workers_find_the_library():
    os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])


def _words(rng, n):
    return ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(n)]


def _docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", 0.5) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    base = _words(rng, 400)
    texts = [(0, None), (1, ""), (2, " \t"), (3, "a" * 3000), (4, "one"), (4, "one"), (None, "no id"), (5, "on e")]
    texts += [(10 + k, " ".join(_words(rng, rng.randint(1, 300)))) for k in range(30)]
    for k in range(12):
        words = list(base)
        words[30 * k] = "changed"
        texts.append((100 + k, " ".join(words)))
    return _docs(spark, texts + [(200, " ".join(base)), (201, " ".join(base))])


def test_exact_duplicates_match_sql(spark, small_dir):
    con = duck(small_dir)
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{small_dir}/documents.parquet')")
    assert_same(exact_dedup.exact_duplicates_job(spark, small_dir), con, exact_dedup.EXACT_DUPLICATES_SQL)


def test_one_row_of_each_text_stays_with_all_columns(corpus):
    kept = exact_dedup.drop_exact_duplicates(corpus).collect()
    bare = [re.sub(r"[ \t-\r]+", "", r["text"] or "") for r in corpus.collect()]
    assert sorted(re.sub(r"[ \t-\r]+", "", r["text"] or "") for r in kept) == sorted(set(bare))
    assert {(r["kept"], r["score"]) for r in kept} == {("own", 0.5)}


def test_operators_take_an_empty_table(spark, corpus):
    none = corpus.limit(0)
    benchmark = spark.createDataFrame([(1, "some words of an item")], "item_id long, text string")
    for result in (exact_dedup.drop_exact_duplicates(none), near_dedup.drop_near_duplicates(none), decontaminate.drop_contaminated(none, benchmark),
                   repeated_passages.remove_repeated_passages(none), licenses.scan_licences(none), personal_data.find_personal_data(none)):
        assert result.count() == 0


def test_near_copies_share_a_group(corpus):
    groups = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicate_groups(corpus).collect()}
    assert {groups[k] for k in (*range(100, 112), 200, 201)} == {100}
    assert all(groups[k] == k for k in range(10, 40))
    assert near_dedup.drop_near_duplicates(corpus).where("doc_id >= 100").count() == 1


def test_members_that_differ_from_the_central_text_are_linked(spark):
    rng = random.Random(4)
    base, texts = _words(rng, 150), []
    for k in range(300):
        words = list(base)
        for place in rng.sample(range(5, 145, 6), 5):
            words[place] = f"edit{place}"
        texts.append((k, " ".join(words)))
    shingles = [near_dedup.labelled_shingles(np.array([hash(w) % 2**64 for w in t.split()], np.uint64)) for _, t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if want[a] != want[b] and near_dedup.aligned_similarity(shingles[a], shingles[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    assert 1 < len(set(want)) < len(texts)
    assert {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicate_groups(_docs(spark, texts)).collect()} == dict(enumerate(want))


def test_short_texts_are_linked_to_longer_copies(spark):
    rng = random.Random(5)
    texts = [" ".join(_words(rng, 8)) for _ in range(200)]
    rows = [(2 * k + more, t + " more" * more) for k, t in enumerate(texts) for more in range(2)]
    groups = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicate_groups(_docs(spark, rows)).collect()}
    assert groups == {k: k - k % 2 for k in range(400)}


def test_alignment_counts_shingles_in_order():
    a = np.arange(100, dtype=np.uint32)
    assert near_dedup.aligned_similarity(a, a) == 1
    assert near_dedup.aligned_similarity(a, np.roll(a, 50)) == 0
    assert near_dedup.aligned_similarity(a, np.append(a[:90], a[:10] + 900)) == pytest.approx(90 / 110)


def test_alignment_takes_texts_of_just_the_least_similarity():
    a = np.arange(35, dtype=np.uint32)
    assert near_dedup.aligned_similarity(a, a[7:]) == near_dedup.aligned_similarity(a[7:], a) == 0.8


def test_components_are_those_of_the_graph(spark):
    edges = [(1, 2), (3, 2), (3, 4), (9, 8), (5, 5), (20, 9), (None, 3)] + [(100 + k, 100) for k in range(50)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys((1, 2, 3, 4), 1), **dict.fromkeys((8, 9, 20), 8), **dict.fromkeys(range(100, 150), 100)}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    base = "".join(rng.choices("abcde fgh", k=5000))
    texts = [(0, None), (1, "a" * 2000), (2, "x" * 399), (3, "é" * 500)]
    for k in range(4, 40):
        starts = [rng.randrange(4000) for _ in range(3)]
        texts.append((k, "".join(base[s : s + rng.randint(300, 800)] + "".join(rng.choices("xyz", k=20)) for s in starts)))
    raw = {i: (t or "").encode() for i, t in texts}
    seen = collections.Counter(b[k : k + 400] for b in raw.values() for k in range(len(b) - 399))
    for row in repeated_passages.remove_repeated_passages(_docs(spark, texts)).collect():
        b = raw[row["doc_id"]]
        gone = {i for k in range(len(b) - 399) if seen[b[k : k + 400]] > 1 for i in range(k, k + 400)}
        assert bytes(row["kept"]) == bytes(c for i, c in enumerate(b) if i not in gone)


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(3)
    items = [(k, " ".join(_words(rng, rng.randint(15, 50)))) for k in range(20)]
    texts, want = [(900, None), (901, " ".join(_words(rng, 400)))], set()
    for n in range(200):
        k, item = rng.choice(items)
        words = item.split()
        for _ in range(len(words) // 5):
            words[rng.randrange(len(words))] = "edited"
        texts.append((n, " ".join(_words(rng, 30) + words + _words(rng, 30)).upper()))
        want.add((n, k))
    found = decontaminate.benchmark_passages(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert pairs <= want and len(pairs) >= 0.98 * len(want)


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = toxicity.toxicity_scores_job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (scores["predicted"] == scores["toxic"]).mean() > 0.95
    assert scores["score"].between(0, 1).all()


@pytest.mark.parametrize("texts", [["", " ", "a  b ", "x▁y", "naïve 中文 😀", "aaaa aaaaaaa", "\x00tab\tline\n", "<s> the"]])
def test_pieces_and_counts_equal_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = token_counts.model_path()
    want = SentencePieceProcessor(model_file=path).encode(texts)
    rows = _docs(spark, list(enumerate(texts)) + [(99, None)])
    coded = {r["doc_id"]: r for r in piece_codec.round_trip(rows, path).collect()}
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(rows, path).collect()}
    assert coded[99]["pieces"] == [] and counts[99] == 0
    for k, text in enumerate(texts):
        assert coded[k]["pieces"] == want[k] and counts[k] == len(want[k])
        assert coded[k]["decoded"] == text.replace("▁", " ")


def test_url_rules_match_sql(spark, small_dir):
    con = duck(small_dir)
    con.execute(f"CREATE VIEW pages AS FROM read_parquet('{small_dir}/pages.parquet')")
    assert_same(url_filter.url_verdicts_job(spark, small_dir), con, url_filter.URL_RULES_SQL)


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.org/x", link.format("http://b.net/es/1")), (2, "http://c.org/y/", '<meta http-equiv="refresh" content="0; url=https://a.org/x?q=1">'),
             (3, "http://d.com/", link.format("http://b.net/es/1")), (4, "http://e.org/", None), (5, None, link.format("http://b.net/es/1"))]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_pages_of_one_script_are_not_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.org/view.php?id=1", link.format("http://b.net/es/1")), (2, "http://a.org/view.php?id=2", None), (3, "http://a.org/view.php", None),
             (4, "http://c.org/", link.format("http://a.org/view.php?id=1")), (5, "http://d.org/", link.format("http://a.org/view.php?id=2"))]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}


def test_personal_data_positions(spark):
    # The address, number and card are made up for this test.
    text = "é a.b@mail.example.org x 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 or +1 (555) 010-0199"
    row = personal_data.find_personal_data(_docs(spark, [(1, text), (2, None)])).orderBy("doc_id").first()
    want = [f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in (("email", "a.b@mail.example.org"), ("ip", "10.0.0.25,"[:-1]), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199"))]
    want[1] = f"ip:{text.index('10.0.0.25,')}:{text.index('10.0.0.25,') + 9}"
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()


def test_written_addresses_and_plain_phone_numbers_are_added(spark):
    # All addresses and numbers are made up for this test.
    texts = []
    for k in range(100):
        texts += [f"write to ann{k} (at) host{k} (dot) org today", f"phone: 555 01{k:02} 234 today", f"in all {k} 200 300 400 were sold", f"bob{k}@mail.example.org"]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(_docs(spark, list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        start, kind = ((9, "email"), (7, "phone"), (0, ""), (0, "email"))[k % 4]
        assert found[k] == (f"{kind}:{start}:{len(text.removesuffix(' today'))}" if kind else "")


def test_licence_labels_and_containment(spark):
    texts = [(1, "Released under the MIT License."), (2, "GNU Lesser General Public License v2.1"), (3, None), (4, "cc-by-nc, CC BY NC")]
    found = {r["doc_id"]: r for r in licenses.scan_licences(_docs(spark, texts)).collect()}
    assert (found[1]["labels"], found[1]["first_word"], found[1]["n_words"]) == ("mit", 1, 5)
    assert (found[2]["labels"], found[2]["n_base"]) == ("lgpl-2.1", 0)
    assert (found[3]["labels"], found[3]["score"], found[3]["first_word"]) == ("", 0.0, None)
    assert (found[4]["n_base"], found[4]["first_word"], found[4]["last_word"]) == (2, 0, 3)


def test_identifiers_short_names_and_licence_texts(spark):
    bsd = "Copyright (c) A. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1."
    cases = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2", "SPDX-License-Identifier: EPL-2.0": "epl-2", "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1", "It is licensed under MIT.": "mit", "Released under the BSD": "bsd", "Released under GPL v3": "gpl-3",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and": "mit",
        bsd: "bsd-2-clause", f"{bsd} Neither the name may be used to endorse or promote products": "bsd-3-clause",
        "He came mit license plates, all rights reserved": "all-rights-reserved,mit", "She studied under an MIT professor": "", "available to MIT students": "",
    }
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licences(_docs(spark, list(enumerate(cases)))).collect()}
    assert found == dict(enumerate(cases.values()))


def test_personal_data_learns_from_every_proposal(spark, monkeypatch):
    fitted = []

    class Counting(personal_data.GBTClassifier):
        def _fit(self, rows):
            fitted.append(rows.count())
            return super()._fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counting)
    # The numbers are made up for this test.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'tel 555 010 0199', 'item 555 010 0199') AS text")
    personal_data.find_personal_data(docs)
    assert 23_000 < fitted[0] < 25_000
