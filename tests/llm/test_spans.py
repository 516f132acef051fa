"""Places in texts against Python's own pattern search, on made-up texts with many and odd matches."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from leaguecast.llm import licenses, personal_data
from leaguecast.llm.spans import match_spans


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _joined(rng, parts, sizes):
    return [None, "", *("".join(rng.choices(parts, k=k)) for k in sizes)]


def test_positions_count_code_points(spark):
    texts = _joined(random.Random(2), ["a", "bb", " ", "12", "7", "é", "😀", "\n"], [1, 2, 3, 5, 9, 40, 500, 3000] * 4)
    for pattern in ("[0-9]+", "a", "b+ ?", "nothing"):
        rows = _docs(spark, texts).select("text", match_spans(F.col("text"), F.lit(pattern)).alias("found")).collect()
        for text, found in rows:
            expected = text if text is None else [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, text)]
            assert found == expected


def test_many_matches_in_one_text(spark):
    text = F.repeat(F.lit("ab 12 "), 100_000)
    last = spark.range(1).select(F.element_at(match_spans(text, F.lit("[0-9]+")), -1)).first()[0]
    assert tuple(last) == (599_997, 599_999, "12")


def _luhn(digits):
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_fixed_formats_match_brute_force(spark):
    # Made-up addresses and numbers, whole and broken, run together at random.
    parts = ["x.y@mail.example.org", "@", "a@b", ".com", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0147",
             "+12", " ", " ", "\n", "-", "7", "word", "é"]
    texts = _joined(random.Random(3), parts, [1, 2, 3, 4, 6, 9, 30, 200] * 12)
    count = lambda hit: len(re.sub("[^0-9]", "", hit))
    formats = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(p) <= 255 for p in hit.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda hit: 14 <= count(hit) <= 19 and _luhn(re.sub("[^0-9]", "", hit))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 10 <= count(hit) <= 15),
    )
    for row in personal_data.find_personal_data(_docs(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        spans = [(m.start(), k, m.end()) for k, (_, pattern, valid) in enumerate(formats) for m in re.finditer(pattern, text) if valid(m[0])]
        assert [row[f"n_{name}"] for name, _, _ in formats] == [sum(s[1] == k for s in spans) for k in range(4)]
        written = ",".join(f"{formats[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        assert row["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(row["spans"].split(","))


def test_licence_phrases_match_brute_force(spark):
    parts = ["under the MIT license", "Apache License, Version 2", "CC-BY-NC", "cc by", "under", " ", ". ", "\n", "é", " the ", "mit", " license "]
    texts = _joined(random.Random(4), parts, [1, 2, 3, 5, 9, 40, 300] * 10)
    phrases = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
    for row in licenses.scan_licences(_docs(spark, texts)).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for label, phrase in phrases for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()]
        starts = [k for k, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row["labels"].split(","))
