"""Personal data in texts: fixed formats, and further spans that boosted trees select.

Strict patterns with checks (octets of an address, Luhn digits of a card) give
the base spans. Loose patterns propose further and overlapping ones: written-out
mail addresses, numbers of any grouping, and values behind words like "token".
Gradient-boosted trees score the proposals by their format and the words before
them. They learn from all proposals of four fifths of the documents: from the base spans, addresses with a plausible domain, numbers
of a phone's length behind a phone word, and values that look random; the
threshold is the lowest score from which on the proposals of the other documents
are right often enough. All of it runs as SQL functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.documents import read_table
from leaguecast.llm.spans import match_spans
from leaguecast.session import cut_lineage

LOCAL = "A-Za-z0-9._%+-"
#: A match can only begin where a run of its characters begins, or where the last match ended.
EMAIL = rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
KINDS = ("email", "ip", "card", "phone", "secret")

#: Proposals: kind, a text that must be there, pattern.
LOOSE = (
    ("email", r"@|[(\[]at[)\]]", r"(?i)[a-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]{1,63}(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[a-z0-9-]{1,63}){1,8}"),
    ("phone", r"[0-9]{3}", r"\+?\(?[0-9][0-9 ()./-]{5,28}[0-9]"),
    ("secret", r"(?i)key|token|secret|passw", r"""(?i)(?<=\b(?:key|token|secret|password|passwd)["']?\s{0,3}[:=]\s{0,3}["']?)[a-z0-9+/_=-]{8,200}"""),
)
CONTEXT = {"says_mail": "mail|contact|write", "says_phone": "phone|tel|call|fax|mobile", "says_number": "card|iban|account|no\\.", "says_secret": "key|token|secret|passw"}
FEATURES = ("n_chars", "n_digits", "n_letters", "n_marks", "has_at", "has_plus", "groups", "mixed", "has_domain", *CONTEXT)
#: The end of an address whose last part can be a top-level domain, and a phone word with no other number behind it.
DOMAIN = r"(?i)(?:\.|dot[)\]] ?)(?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|museum|example)$"
PHONE_WORD = r"\b(?:tele)?(?:phone|tel|call|fax|mobile)\b[^0-9]*$"
PRECISION = 0.95


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda v: F.when(v > 4, v * 2 - 9).otherwise(v * 2)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(F.coalesce(c.try_cast("int"), F.lit(0)))).otherwise(F.coalesce(c.try_cast("int"), F.lit(0))))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def _spans_of(text: Column, kind: str, marker: str, pattern: str, valid=None) -> Column:
    """Matches of ``pattern`` as spans; texts without ``marker`` are not searched."""
    found = match_spans(text, F.lit(pattern))
    if valid is not None:
        found = F.filter(found, lambda x: valid(x["hit"]))
    spans = F.transform(found, lambda x: F.struct(x["start"], F.lit(KINDS.index(kind)).alias("order"), x["end"], x["hit"]))
    return F.when(text.rlike(marker), spans).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,hit:string>>"))


def base_spans(text: Column) -> Column:
    """All spans of the fixed formats, ordered by start."""
    digits = lambda hit: F.regexp_replace(hit, "[^0-9]", "")
    n_digits = lambda hit: F.char_length(digits(hit))
    return F.array_sort(
        F.concat(
            _spans_of(text, "email", "@", EMAIL),
            _spans_of(text, "ip", r"[0-9]\.[0-9]", IP, lambda hit: hit.rlike(OCTETS)),
            _spans_of(text, "card", r"[0-9][\x20-]?[0-9]", CARD, lambda hit: F.when(n_digits(hit).between(14, 19), luhn_valid(digits(hit))).otherwise(False)),
            _spans_of(text, "phone", r"\+[0-9]", PHONE, lambda hit: n_digits(hit).between(10, 15)),
        )
    )


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["order"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _overlaps(spans: Column, s: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))


def _described(found: DataFrame) -> DataFrame:
    """Format and context of every proposed span, one row each, with what it is taken for in training."""
    hit, before = F.col("span.hit"), F.lower("span.before")
    count = lambda chars: F.char_length(F.regexp_replace(hit, f"[^{chars}]", "")).cast("double")
    columns = {
        "n_chars": F.char_length(hit).cast("double"),
        "n_digits": count("0-9"),
        "n_letters": count("A-Za-z"),
        "n_marks": count(".()/_=-"),
        "has_at": hit.rlike("@|at[)\\]]").cast("double"),
        "has_plus": hit.startswith("+").cast("double"),
        "groups": F.size(F.split(hit, "[^0-9A-Za-z]+")).cast("double"),
        "mixed": hit.rlike("[0-9][A-Za-z]+[0-9]").cast("double"),
        "has_domain": hit.rlike(DOMAIN).cast("double"),
        **{name: before.rlike(words).cast("double") for name, words in CONTEXT.items()},
    }
    random_looking = (F.col("span.order") == KINDS.index("secret")) & hit.rlike("^(?=.*[0-9])(?=.*[A-Za-z]).{16,}$")
    address = (F.col("span.order") == KINDS.index("email")) & hit.rlike(DOMAIN)
    number = (F.col("span.order") == KINDS.index("phone")) & columns["n_digits"].between(7, 15) & before.rlike(PHONE_WORD)
    return found.select("row", "doc_id", "span", (F.col("span.in_base") | random_looking | address | number).cast("double").alias("label"), *(c.alias(n) for n, c in columns.items()))


def _select(described: DataFrame) -> DataFrame | None:
    """The proposals whose calibrated score is high enough; none if there is nothing to learn from."""
    described = cut_lineage(described)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    if described.where(~held_out).agg(F.count_distinct("label")).first()[0] < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=8, maxDepth=4, seed=3).fit(vectors.transform(described.where(~held_out)))
    scored = lambda rows: trees.transform(vectors.transform(rows)).withColumn("score", vector_to_array("probability")[1])
    steps = scored(described.where(held_out)).groupBy(F.floor(F.col("score") * 50).alias("step")).agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    threshold, right, n = 1.0, 0.0, 0
    for step in sorted(steps.collect(), key=lambda s: -s["step"]):
        right, n = right + step["right"], n + step["n"]
        if right < PRECISION * n:
            break
        threshold = step["step"] / 50
    return scored(described.where("NOT span.in_base")).where(F.col("score") >= threshold)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` describe
    the base spans; ``spans`` lists them together with the selected ones, as
    ``kind:start:end`` by start and joined by commas. Positions are code points
    of the original text, ends are exclusive. Null texts count as empty.
    """
    text = F.col("text")
    near = lambda s: F.substring(text, F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20)))
    loose = F.concat(*(_spans_of(text, *rule) for rule in LOOSE))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", base_spans(text).alias("base"))
    proposed = F.transform(loose, lambda s: F.struct(s["start"], s["order"], s["end"], s["hit"], near(s).alias("before"), _overlaps(F.col("base"), s).alias("in_base")))
    rows = cut_lineage(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", proposed.alias("proposed")))

    selected = _select(_described(rows.select("row", "doc_id", F.explode("proposed").alias("span"))))
    every = F.col("base")
    if selected is not None:
        extra = F.collect_list(F.struct("span.start", "span.order", "span.end", "span.hit")).alias("extra")
        rows = rows.join(selected.groupBy("row").agg(extra), "row", "left")
        every = F.when(F.col("extra").isNull(), every).otherwise(F.array_sort(F.concat("base", "extra")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["order"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, KINDS[:4]), F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(every).alias("spans"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
