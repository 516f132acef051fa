"""Licence notices in texts, by ordered signature rules.

A signature is a pattern over the words of a text: an SPDX identifier, a short
name behind a grant, a standard sentence of a licence's text, or one of the
licence's full names with or without a grant. All but the last outrank "all
rights reserved", which often stands above a licence's text. Only texts with a
licence word are searched, and only by signatures whose keyword they contain.
Where one match lies inside another of the same or a higher priority, it is
dropped, so "gpl" inside "lgpl 2 1" names no licence of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import read_table
from leaguecast.llm.spans import match_spans
from leaguecast.llm.url_filter import LOWER, UPPER

#: Label, keyword that the text must contain, and the licence's names as patterns over lower-case words.
LICENCES = (
    ("agpl-3", "affero", "gnu affero general public license(?: version| v)? v?3(?: 0)?"),
    ("agpl-3", "agpl", "agpl(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license(?: version| v)? v?2 1"),
    ("lgpl-3", "lesser", "gnu lesser general public license(?: version| v)? v?3(?: 0)?"),
    ("lgpl", "lesser", "gnu lesser general public license"),
    ("lgpl", "lgpl", "lgpl(?: v?[23](?: [01])?)?"),
    ("gpl-2", "general", "gnu general public license(?: version| v)? v?2(?: 0)?"),
    ("gpl-3", "general", "gnu general public license(?: version| v)? v?3(?: 0)?"),
    ("gpl", "general", "gnu general public license"),
    ("gpl-2", "gpl", "gpl(?: version)? v?2(?: 0)?"),
    ("gpl-3", "gpl", "gpl(?: version)? v?3(?: 0)?"),
    ("gpl", "gpl", "gnu gpl"),
    ("apache-2", "apache", "apache(?: software)? license(?: version| v)?(?: v?)?2(?: 0)?"),
    ("apache-2", "apache", "apache 2(?: 0)?(?: license)?"),
    ("apache-1.1", "apache", "apache(?: software)? license(?: version| v)?(?: v?)?1 1"),
    ("mit", "mit", "mit license"),
    ("mit", "expat", "expat license"),
    ("x11", "x11", "x11 license"),
    ("isc", "isc", "isc license"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) license"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd) license"),
    ("bsd", "bsd", "bsd license"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? v?1 1"),
    ("mpl-2", "mozilla", "mozilla public license(?: version| v)? v?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license(?: version| v)? v?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public license(?: version| v)? v?2(?: 0)?"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("cddl", "common", "common development and distribution license"),
    ("cpl", "common", "common public license"),
    ("artistic-2", "artistic", "artistic license(?: version| v)? v?2(?: 0)?"),
    ("artistic", "artistic", "artistic license"),
    ("boost", "boost", "boost software license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("python", "python", "python software foundation license"),
    ("php", "php", "php license"),
    ("ofl", "font", "sil open font license"),
    ("odbl", "database", "open (?:data commons open )?database license"),
    ("gfdl", "documentation", "gnu free documentation license"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] 0)?"),
    ("cc-by", "cc", "cc by(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
    ("public-domain", "domain", "public domain"),
    ("all-rights-reserved", "rights", "all rights reserved"),
)
#: How sure a notice is, by what stands around the licence's name, the surest first.
GRANTS = (
    (1.0, "spdx license identifier {}"),
    (0.95, "(?:licensed|released|distributed|published|available|dedicated|placed) (?:under|in|into|to)(?: the)?(?: terms of)?(?: the)? {}"),
    (0.9, "(?:under|subject to|governed by)(?: the)? (?:terms|conditions)(?: and conditions)? of(?: the)? {}"),
    (0.85, "(?:redistribute|modify|use) it under(?: the)?(?: terms of)?(?: the)? {}"),
    (0.8, "under(?: the)?(?: gnu)? {}"),
    (0.5, "{}"),
)
#: Label and SPDX identifiers, as patterns over lower-case words.
SPDX = (
    ("mit", "mit(?: 0)?"), ("isc", "isc"), ("0bsd", "0bsd"), ("x11", "x11"), ("zlib", "zlib"), ("boost", "bsl 1 0"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"),
    ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"), ("bsd-4-clause", "bsd 4 clause"), ("apache-1.1", "apache 1 1"), ("apache-2", "apache 2 0"),
    ("gpl-2", "gpl 2 0"), ("gpl-3", "gpl 3 0"), ("lgpl-2.1", "lgpl 2 1"), ("lgpl-3", "lgpl 3 0"), ("agpl-3", "agpl 3 0"), ("gfdl", "gfdl 1 [1-3]"),
    ("mpl-1.1", "mpl 1 1"), ("mpl-2", "mpl 2 0"), ("epl-1", "epl 1 0"), ("epl-2", "epl 2 0"), ("eupl", "eupl 1 [0-2]"), ("cddl", "cddl 1 [01]"), ("cpl", "cpl 1 0"),
    ("artistic-2", "artistic 2 0"), ("artistic", "artistic 1 0"), ("python", "(?:psf|python) 2 0"), ("php", "php 3 0?[01]"), ("ofl", "ofl 1 [01]"), ("odbl", "odbl 1 0"), ("cc0", "cc0 1 0"),
    *((f"cc-{kind}", f"cc {kind.replace('-', ' ')} [1-4] [05]") for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")),
)
#: Short names that only count behind a grant, because they also mean other things.
SHORT_NAMES = (("bsd", "bsd"), ("gpl", "gpl"), ("mpl", "mpl"), ("epl", "epl"), *SPDX)
#: Label, keyword and standard sentence of licence texts; of those for the same words, the first counts.
SOURCE_FORMS = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
SENTENCES = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission to use", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission to use", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("bsd-4-clause", "redistribution and use", f"{SOURCE_FORMS}(?=.{{0,2000}} all advertising materials mentioning)"),
    ("bsd-3-clause", "redistribution and use", f"{SOURCE_FORMS}(?=.{{0,2000}} endorse or promote products)"),
    ("bsd-2-clause", "redistribution and use", SOURCE_FORMS),
    ("zlib", "in no event will the authors", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
)
#: Phrases that always count, wherever their words stand together.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LICENCE_WORD = rf"(?i)licen[cs]e|spdx|gpl|wtfpl|cc0|public{BREAK}domain|rights{BREAK}reserved|creative{BREAK}commons|apache{BREAK}2|cc{BREAK}by"
LICENCE_WORD += rf"|hereby{BREAK}granted|redistribution{BREAK}and{BREAK}use|held{BREAK}liable|free{BREAK}and{BREAK}unencumbered"
LICENCE_WORD += rf"|(?:under|of){BREAK}(?:the{BREAK})?(?:mit|isc|0?bsd|bsl|mpl|epl|eupl|cddl|cpl|zlib|x11|apache|artistic|psf|python|php|ofl|odbl)(?![A-Za-z])"


def certain_signatures() -> list[tuple[float, str, str, str]]:
    """The signatures that outrank "all rights reserved": identifiers, licence texts and short names behind a grant."""
    grant = "(?:licensed|released|distributed|published|available|provided) under(?: the)?(?: terms of)?(?: the)?|under(?: the)? terms of(?: the)?|licen[cs]e"
    # A further identifier is a match of its own, so that each one of "MIT OR Apache-2.0" counts.
    spdx = "(?: spdx license identifier|(?<=spdx license identifier[a-z0-9 ]{0,60} (?:or|and)))"
    return [
        *((1.0, label, " spdx license identifier ", f"{spdx} (?:{name})(?= )") for label, name in SPDX),
        *((1.0, label, f" {keyword}", f" {sentence}(?= )") for label, keyword, sentence in SENTENCES),
        *((0.95, label, f" {name.split('(')[0].split(' ')[0]}", f" (?:{grant}) (?:{name})(?= )") for label, name in SHORT_NAMES),
    ]


def signatures() -> list[tuple[float, str, str, str]]:
    """Certainty, label, keyword and pattern of every signature, in order of priority."""
    return certain_signatures() + [(sure, label, f" {keyword}", f" {grant.format(f'(?:{name})')}(?= )") for sure, grant in GRANTS for label, keyword, name in LICENCES]


def _places(words: Column) -> Column:
    """All places of the fixed phrases: struct of first word and label."""

    def of(label: str, phrase: str) -> Column:
        # With one character for each word, positions are word numbers.
        marked = F.regexp_replace(words, f" {phrase}(?= )", " \x01" + " -" * phrase.count(" "))
        short = F.replace(F.regexp_replace(marked, " [^ \x01]+", "-"), F.lit(" "), F.lit(""))
        found = F.transform(match_spans(short, F.lit("\x01")), lambda x: F.struct(x["start"].cast("long").alias("word"), F.lit(label).alias("label")))
        return F.when(F.contains(words, F.lit(f" {phrase} ")), found).otherwise(F.array().cast("array<struct<word:bigint,label:string>>"))

    return F.concat(*(of(*p) for p in PHRASES))


def _notices(words: Column) -> Column:
    """All matches of the signatures whose keyword the words contain."""
    names = ("order", "sure", "label", "keyword", "pattern")
    rules = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, (k, *rule)))) for k, rule in enumerate(signatures())))

    def matches(rule: Column) -> Column:
        own = [rule[n].alias(n) for n in ("order", "sure", "label")]
        return F.transform(match_spans(words, rule["pattern"]), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), *own))

    return F.flatten(F.transform(F.filter(rules, lambda r: F.contains(words, r["keyword"])), matches))


def _uncontained(found: Column) -> Column:
    """The matches that lie in no other match of at least their certainty."""

    def inside(s: Column, t: Column) -> Column:
        wider = (t["end"] - t["start"]) > (s["end"] - s["start"])
        return (t["start"] <= s["start"]) & (t["end"] >= s["end"]) & (wider | (t["order"] < s["order"])) & (t["sure"] >= s["sure"])

    certain = F.exists(found, lambda t: t["order"] < len(certain_signatures()))
    return F.filter(found, lambda s: ~F.exists(found, lambda t: inside(s, t)) & ~((s["label"] == "all-rights-reserved") & certain))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every document.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for the fixed phrases (words count from 0, null without a place);
    ``labels`` with those of the signatures; ``score``, the certainty of the
    surest notice. Labels are distinct, sorted and joined by commas. Null texts
    count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.when(text.rlike(LICENCE_WORD), text).alias("text"))
    lower = F.translate("text", UPPER, LOWER)
    rows = rows.select("doc_id", "n_words", F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, BREAK, " ")), F.lit(" ")).alias("words"))
    words = F.col("words")
    rows = rows.select("doc_id", "n_words", F.when(words.isNotNull(), _places(words)).alias("places"), F.when(words.isNotNull(), _notices(words)).alias("found"))
    rows = rows.withColumn("found", _uncontained(F.col("found")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, own = F.transform("places", lambda p: p["label"]), F.transform("found", lambda x: x["label"])
    sure = F.array_max(F.concat(F.transform("found", lambda x: x["sure"]), F.transform("places", lambda p: F.lit(0.8))))
    return rows.select(
        "doc_id",
        "n_words",
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["word"])).alias("last_word"),
        F.coalesce(joined(base), F.lit("")).alias("base_labels"),
        F.coalesce(joined(F.concat(base, own)), F.lit("")).alias("labels"),
        F.coalesce(sure, F.lit(0.0)).cast("double").alias("score"),
    )


def licence_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licences(read_table(spark, data_dir, "documents"))
