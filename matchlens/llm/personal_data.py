"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Everything is a column expression. A span's position is found by splitting the
text at the pattern's matches and adding up the lengths of the pieces. Patterns
are written so that a match attempt never goes back over a long run of characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

NEAR = 40
LEAST_SCORE = 0.5
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod97(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved to the end."""
    moved = F.concat(F.substr(value, F.lit(5)), F.substr(value, F.lit(1), F.lit(4)))

    def add(left: Column, at: Column) -> Column:
        code = F.ascii(F.substr(moved, at, F.lit(1)))
        return F.when(code < 58, left * 10 + code - 48).otherwise(left * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: ``hint`` is a cheap test whether the pattern can match at all."""

    name: str
    pattern: str
    hint: str
    context: str
    score: float


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "mail|contact|write",
        0.8,
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", "ip|host|server|address", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){15}", "card|credit|visa|payment", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", "phone|call|tel|mobile|fax", 0.6),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11}", "iban|account|bank", 0.8),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9]{32,64}(?![A-Za-z0-9])", r"[A-Za-z0-9]{32}", "token|key|secret|password", 0.3),
)
BASE = ("email", "ip", "card", "phone")


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return _mod97(value) if kind == "iban" else F.lit(True)


def find_spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order: ``kind``, ``start``, ``end`` (code points, end exclusive), ``score``."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["value"]), F.lit(0))
        near = F.lower(F.right(pair["gap"], F.lit(NEAR))).rlike(rf"\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, 0.2).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"), score.alias("score"))
        good = F.when(pair["value"].isNotNull(), _confirmed(kind.name, pair["value"]) & (score >= LEAST_SCORE)).otherwise(False)
        return F.struct(end.alias("at"), F.when(good, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    spans = F.aggregate(pairs, start, add, lambda result: result["spans"])
    return F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(SPAN))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``text``, ``found`` (spans by kind as in ``KINDS``, then start) and
    ``n_...`` for each of the kinds in ``BASE``, which need no context. A null text is empty
    and has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    each = slim.select("*", *[find_spans(F.col("text"), kind).alias(kind.name) for kind in KINDS])
    counts = [F.size(name).cast("long").alias(f"n_{name}") for name in BASE]
    return each.select(
        "doc_id",
        "text",
        *counts,
        F.concat(*BASE).alias("base"),
        F.concat(*[kind.name for kind in KINDS]).alias("found"),
    )


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    All columns and rows stay; overlapping spans become one. A null text stays null.
    """
    text = F.col("text")
    spans = F.array_sort(F.transform(F.concat(*[find_spans(text, kind) for kind in KINDS]), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(so_far: Column, span: Column) -> Column:
        piece = F.substr(text, so_far["at"] + 1, span["start"] - so_far["at"])
        more = F.concat(so_far["parts"], F.array(piece, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        parts = F.when(span["start"] >= so_far["at"], more).otherwise(so_far["parts"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), parts.alias("parts"))

    def whole(result: Column) -> Column:
        return F.array_join(F.concat(result["parts"], F.array(F.substr(text, result["at"] + 1))), "")

    marked = docs.withColumn("text", F.struct(text.alias("text"), spans.alias("spans")))
    text = F.col("text.text")
    clean = F.when(F.size("text.spans") > 0, F.aggregate("text.spans", begin, cut, whole)).otherwise(text)
    return marked.withColumn("text", clean).select(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document, as counts, one digest of the plain kinds and all spans."""
    found = personal_data(spark.read.parquet(table_path(folder, "documents", spark)))
    return found.select(
        "doc_id",
        *[f"n_{name}" for name in BASE],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
