"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

All work is done by Spark's own SQL functions. The patterns are written so that a very long
run of characters is read once: a run that fails is not tried again from its middle, and
repetitions never give characters back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import around, let, matches, read

LEAST_SCORE = 0.5       # spans below this score are dropped
CONTEXT_GAIN = 0.3      # added when a context word stands shortly before or after the span


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right is doubled."""
    def weigh(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + weigh(i)) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (IBAN) without spaces passes its check: first four characters
    last, letters as 10 to 35, remainder 1 when divided by 97."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), step) == 1


# Account numbers: length by country, and the countries with it.
ACCOUNTS = {15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
            22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
            25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
            28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
            31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """An account number as long as its country's are, so that upper-case words after it stay out. Any other
    one runs on as far as it can, but not into one of the right length."""
    known = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, countries in ACCOUNTS.items())
    known = rf"(?=[A-Z]{{2}}[0-9]{{2}})(?:{known})(?![A-Za-z0-9])"
    return rf"(?<![A-Za-z0-9])(?:{known}|[A-Z]{{2}}[0-9]{{2}}(?:(?:\x20(?!{known}))?[A-Z0-9]){{11,30}}(?![A-Za-z0-9]))"


def _card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(12, 19), luhn(d)).otherwise(False))


def _card_beside_digits() -> str:
    """A card number as its issuers write it, in a longer run of digits: with an expiry date or a check number
    before or after it. The run as a whole is no card, so the plain pattern misses it."""
    groups = r"(?:4[0-9]{3}|5[1-5][0-9]{2}|2[2-7][0-9]{2}|6(?:011|5[0-9]{2}))(?:[\x20-]?[0-9]{4}){3}|3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}"
    return rf"(?<![0-9])(?=[2-6])(?:{groups})(?=[\x20-][0-9])|(?<=[0-9][\x20-])(?=[2-6])(?:{groups})(?![0-9])"


CARD_BESIDE_DIGITS = _card_beside_digits()


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` holds without context; ``gate`` is a string that every match contains."""
    name: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    gate: str | None = None


# The first four are always reported when they are valid; the others partly need context.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7,
         r"mail|contact|write to", gate="@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", 0.6, r"\bip\b|host|server|address",
         lambda v: v.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"), "."),
    Kind("card", r"[0-9]++(?:[\x20-][0-9]++)*+", 0.6, r"card|visa|credit|debit|carte|karte|tarjeta", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, r"phone|call|tel|mobile|fax",
         lambda v: F.length(_digits(v)).between(9, 15), "+"),
    Kind("card_number", CARD_BESIDE_DIGITS, 0.6, r"card|visa|credit|debit|carte|karte|tarjeta", _card),
    Kind("iban", _account_pattern(), 0.6, r"iban|account|konto|compte",
         lambda v: let(F.replace(v, F.lit(" "), F.lit("")), mod97)),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"ssn|social security",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), "-"),
    Kind("local_phone", r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", 0.3, r"phone|call|\btel|mobile|fax"),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{24,128}(?![A-Za-z0-9])", 0.3, r"token|secret|password|api.?key|bearer"),
)
BASE = tuple(k.name for k in KINDS[:4])


def _score(kind: Kind, context: Column) -> Column:
    return F.lit(kind.score) + F.when(context.rlike(f"(?i){kind.context}"), CONTEXT_GAIN).otherwise(0.0)


def find_spans(text: Column) -> Column:
    """Spans of personal data in ``text``: array of (start, rank, end, kind, score), by start,
    then in the order of ``KINDS``. Positions count code points, end exclusive. Spans of
    different kinds may overlap. Null and empty texts have none."""
    def of(kind: Kind, t: Column) -> Column:
        found = F.transform(F.filter(matches(t, kind.pattern), lambda m: kind.valid(m.value)), lambda m: F.struct(
            m.start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m.end.alias("end"),
            F.lit(kind.name).alias("kind"), _score(kind, m.context).alias("score")))
        sure = F.filter(found, lambda s: s.score >= LEAST_SCORE)
        return sure if kind.gate is None else F.when(F.contains(t, F.lit(kind.gate)), sure).otherwise(
            F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>"))

    return let(F.coalesce(text, F.lit("")), lambda t: F.sort_array(F.concat(*(of(k, t) for k in KINDS))))


def mask(text: Column) -> Column:
    """``text`` with every span of personal data replaced by its kind, like ``<email>``. Kinds
    are masked one after another, so a span inside an already masked one leaves nothing. Null stays null."""
    def of(kind: Kind, t: Column) -> Column:
        def joined(hits: Column, gaps: Column) -> Column:
            pieces = F.transform(hits, lambda h, i: F.concat(F.get(gaps, i), F.when(
                kind.valid(h) & (_score(kind, around(gaps, i)) >= LEAST_SCORE), f"<{kind.name}>").otherwise(h)))
            return F.concat(F.array_join(pieces, ""), F.element_at(gaps, -1))
        return let(F.regexp_extract_all(t, F.lit(kind.pattern), F.lit(0)), lambda hits: F.when(
            F.size(hits) > 0, let(F.split(t, kind.pattern, -1), lambda gaps: joined(hits, gaps))).otherwise(t))

    for kind in KINDS:
        text = let(text, partial(of, kind))
    return text


def mask_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` masked; all rows and other columns stay."""
    return docs.withColumn(text_col, mask(F.col(text_col)))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the spans of the first four kinds, and all spans."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(name: str) -> Callable[[Column], Column]:
        return lambda s: s.kind == name

    found = read(spark, root, "documents").select("doc_id", find_spans(F.col("text")).alias("all"))
    return found.select(
        "doc_id",
        *(F.size(F.filter("all", of_kind(k))).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(written(F.filter("all", lambda s: s["rank"] < len(BASE))), 256).alias("base_sha256"),
        written(F.col("all")).alias("spans"))
