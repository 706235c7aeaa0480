"""Finding personal data and secrets in whole texts, with Spark's functions only.

Regular expressions propose spans. Checksums (Luhn for payment cards, mod-97 for
bank accounts) and ranges confirm them, and words just before a span raise its
score. Emails, network addresses, cards and phone numbers that pass their check are
always reported; account numbers and access tokens need the score.

The expressions avoid repeated groups, on which Java's matcher recurses: the dots
and gaps that belong to a value are first replaced by one private-use character
each, so that a value is a plain run of characters. Positions stay the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import corpus_table

GAP, DOT = "", ""
KINDS = ("email", "ip", "card", "phone", "iban", "token")
BASE_KINDS = KINDS[:4]

LOCAL = rf"A-Za-z0-9._%+{DOT}-"
PATTERNS = {
    # A run is tried from its start or from the end of the match before, never from inside.
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++{DOT}[A-Za-z0-9{DOT}-]++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"(?<![0-9{GAP}])(?=(?:{GAP}?[0-9]){{14}})(?!(?:{GAP}?[0-9]){{20}})[0-9{GAP}]++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])",
    "token": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{32,128}(?![A-Za-z0-9_-])",
}
# What a text must hold for a kind to be looked for at all.
NEEDED = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": "[+][0-9]", "iban": "[A-Z]{2}[0-9]{2}", "token": "[A-Za-z0-9_-]{32}"}
# Score of a confirmed span, and words before it that add CONTEXT_GAIN.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "token": 0.4}
CONTEXT = {
    "email": r"(?i)\b(e-?mail|contact|write)\b",
    "ip": r"(?i)\b(ip|address|host|server)\b",
    "card": r"(?i)\b(card|credit|visa|payment)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax)\b",
    "iban": r"(?i)\b(iban|account|bank|konto)\b",
    "token": r"(?i)\b(token|key|secret|password|passwd|bearer)\b",
}
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"
CONTEXT_CHARS, CONTEXT_GAIN, LEAST_SCORE = 40, 0.3, 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    backwards = F.split(F.reverse(digits), "")

    def add(total: Column, at: Column) -> Column:
        digit = F.element_at(backwards, at + 1).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(at % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number's check digits hold: its value, rotated by four, leaves 1."""
    rotated = F.split(F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4)), "")

    def add(rest: Column, char: Column) -> Column:
        value = F.when(char.rlike("[0-9]"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.filter(rotated, lambda x: x != ""), F.lit(0), add) == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(\.|$)){4}$")
    if kind == "card":
        return luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    if kind == "iban":
        return mod97(found)
    if kind == "token":
        return found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    return F.lit(True)


def _marked(kind: str, text: Column) -> Column:
    """The text with the joints inside this kind's values replaced, at equal length."""
    if kind == "email":
        return F.regexp_replace(text, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", DOT)
    if kind == "card":
        return F.regexp_replace(text, "(?<=[0-9])[ -](?=[0-9])", GAP)
    return text


def _spans(kind: str, text: Column) -> Column:
    """All confirmed spans of a kind, from what lies between the matches and the matches."""
    marked, pattern = _marked(kind, text), F.lit(PATTERNS[kind])
    steps = F.zip_with(
        F.split(marked, PATTERNS[kind], -1),
        F.regexp_extract_all(marked, pattern, F.lit(0)),
        lambda gap, found: F.struct(
            F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), found.alias("found")
        ),
    )
    none = F.array().cast(SPANS)
    begin = F.struct(F.lit(0).alias("end"), none.alias("spans"))

    def step(state: Column, at: Column) -> Column:
        start = state["end"] + at["gap"]
        end = start + F.length(at["found"])
        score = F.lit(SCORES[kind]) + F.when(at["before"].rlike(CONTEXT[kind]), CONTEXT_GAIN).otherwise(0.0)
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            score.alias("score"),
        )
        counts = _confirmed(kind, at["found"]) & (F.lit(kind in BASE_KINDS) | (score >= LEAST_SCORE))
        kept = F.when(counts, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("end"), kept.alias("spans"))

    matched = F.filter(steps, lambda at: at["found"].isNotNull())
    found = F.aggregate(matched, begin, step, lambda state: state["spans"])
    return F.when(text.rlike(NEEDED[kind]), found).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data per document.

    Reads `doc_id` and `text`. Returns `doc_id` and `spans`, ordered by start and
    then by kind as listed in KINDS: `start` and `end` (code points, end
    exclusive), `kind` and `score`. Spans of one kind never overlap, those of
    different kinds may. A null or empty text has none; repeated rows are each
    searched; an empty table gives no rows.
    """
    texts = docs.select(
        "doc_id", F.translate(F.coalesce("text", F.lit("")), GAP + DOT, "??").alias("_text")
    )
    found = texts.select("doc_id", *(_spans(kind, F.col("_text")).alias(kind) for kind in KINDS))
    return found.select("doc_id", F.array_sort(reduce(F.concat, map(F.col, KINDS))).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts, all spans, and a digest of the four base kinds."""
    found = find_personal_data(corpus_table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
