"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a Spark SQL expression on one row, so a text never leaves the JVM
and nothing is shuffled. Numbers that are common elsewhere too, such as those of passports, count only near a word that names them.
Cheap tests keep texts without an ``@``, a plus sign or enough digits away from the patterns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import CONTEXT_CHARS, SPANS, listed, matches, parts

LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``worth`` tests a text cheaply, ``valid`` confirms a match, ``score`` is
    what a confirmed match counts without, and ``score + 0.2`` with, one of the words in ``context`` before it.
    It is personal data from ``LEAST_SCORE`` on."""

    name: str
    pattern: str
    worth: Callable[[Column], Column]
    valid: Callable[[Column], Column]
    score: float
    context: str

    def scored(self, before: Column) -> Column:
        return F.when(F.lower(before).rlike(self.context), F.lit(self.score + 0.2)).otherwise(F.lit(self.score))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_iban(match: Column) -> Column:
    """The ISO 7064 check: with its first four characters last and A to Z as 10 to 35, the number is 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).when(code >= 48, (rest * 10 + code - 48) % 97).otherwise(rest)

    return F.length(plain).between(15, 34) & (F.aggregate(turned, F.lit(0), lambda rest, char: add(rest, char).cast("int")) == 1)


# Characters in the account numbers of each country, its code included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four or in one piece, as long as their country has them and no longer."""
    def rest(length: int) -> str:
        fours, left = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{left}}}" if left else "")

    countries = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, codes in IBAN_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{countries})(?![A-Za-z0-9])"


# The first four patterns match where the plain forms in the comments do. A look behind keeps
# long runs of letters or digits from being tried again at each of their characters.
KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda text: F.contains(text, F.lit("@")), lambda match: F.lit(True), 0.8, "mail|contact|kontakt|correo|courriel"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda text: text.rlike(r"[0-9]\.[0-9]"), _is_ip, 0.6, r"\bip\b|address|server|host|client"),
    # [0-9]([ -]?[0-9])+
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda text: text.rlike("[0-9](?:[ -]?[0-9]){13}"), _is_card, 0.7, "card|visa|karte|carte|tarjeta|credit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda text: F.contains(text, F.lit("+")), lambda match: F.length(_digits(match)).between(10, 15), 0.6,
         "phone|call|tel|fax|mobil"),
    Kind("iban", _iban_pattern(),
         lambda text: text.rlike("[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"), _is_iban, 0.6, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda text: text.rlike("[0-9]{3}-[0-9]{2}-[0-9]{4}"), lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"), 0.4, r"\bssn\b|social security"),
    Kind("passport", r"(?<![A-Za-z0-9])[A-Z]{1,2}[0-9]{6,8}(?![A-Za-z0-9])",
         lambda text: text.rlike("(?i)passport|passeport|reisepass|pasaporte"), lambda match: F.lit(True), 0.4, "passport|passeport|reisepass|pasaporte"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed matches as an array of (start, kind number, end, score), by start, in code points."""
    confirmed = F.filter(matches(text, kind.pattern), lambda m: kind.valid(m["match"]))
    scored = F.transform(confirmed, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("kind"), m["end"].alias("end"), kind.scored(m["before"]).alias("score")))
    empty = F.array().cast(SPANS)
    return F.when(kind.worth(text), F.filter(scored, lambda span: span["score"] >= LEAST_SCORE)).otherwise(empty)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail addresses, IP addresses, payment cards, phone numbers, bank accounts and identity numbers in every whole text.

    Needs doc_id and text, ignores other columns. Returns one row per input row:
    the number of spans of each kind, ``found`` (array of start, kind, end and score, in
    code points, end exclusive), ``spans`` as text, and a hash of the spans that are
    of the first four kinds. A null text counts as empty. A kind's own spans never overlap; spans of different kinds may.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", *[_spans(F.col("text"), k, kind).alias(kind.name) for k, kind in enumerate(KINDS)])
    every, names = F.concat(*[F.col(kind.name) for kind in KINDS]), [kind.name for kind in KINDS]
    return rows.select(
        "doc_id", *[F.size(name).cast("long").alias(f"n_{name}") for name in BASE_KINDS],
        F.sha2(listed(F.concat(*BASE_KINDS), names), 256).alias("base_sha256"), listed(every, names).alias("spans"),
        F.size("iban").cast("long").alias("n_iban"),
        F.transform(F.array_sort(every), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*[F.lit(name) for name in names]), s["kind"] + 1).alias("kind"),
            s["score"].alias("score"))).alias("found"))


def _redacted(text: Column, kind: Kind) -> Column:
    def put_back(part: Column) -> Column:
        match = part["match"]
        counts = kind.valid(match) & (kind.scored(F.right(part["between"], F.lit(CONTEXT_CHARS))) >= LEAST_SCORE)
        return F.concat(part["between"], F.when(match.isNull(), F.lit("")).when(counts, F.lit(f"[{kind.name}]")).otherwise(match))

    return F.when(kind.worth(text), F.array_join(F.transform(parts(text, kind.pattern), put_back), "")).otherwise(text)


def redact(docs: DataFrame, column: str = "text") -> DataFrame:
    """Replace every confirmed match in a text column by its kind in brackets; null stays null."""
    for kind in sorted(KINDS, key=lambda kind: kind.name == "card"):  # a phone number may hold what looks like a card
        docs = docs.withColumn(column, _redacted(F.col(column), kind))
    return docs


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
