"""License notices in texts: ordered signature rules behind a keyword filter.

Texts are reduced to lower-case words separated by single spaces, so that the rules can
be written without regard to punctuation or line breaks. A text with one of the keywords is
searched for stretches that may be a notice: a license's name, or a list of names after
"licensed under" and the like. The rules are tried on these short stretches only, and there
only those whose own keyword occurs.

The rules run from the most to the least specific. A match inside the words of an earlier
rule's match is dropped: "gnu lesser general public license version 3" is not reported as the
plain license that it contains. What follows "not licensed under" is not reported either.

All work is done by Spark's own SQL functions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import let, lower_ascii, read, running_totals

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that are always reported, wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# License families: label, keyword, how the name is written, versions. A version's dot is a space here.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", ("1 0", "3 0", "3")),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e", ("2 1", "3 0", "3")),
    ("lgpl", "library general", r"(?:gnu )?library general public licen[sc]e", ("2 0", "2")),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e", ("1 0", "2 0", "3 0", "1", "2", "3")),
    ("apache", "apache", r"apache (?:software )?licen[sc]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", r"eclipse public licen[sc]e", ("1 0", "2 0")),
    ("eupl", "european union", r"european union public licen[sc]e", ("1 0", "1 1", "1 2")),
    ("cddl", "common development", r"common development and distribution licen[sc]e", ("1 0", "1 1")),
    ("cpl", "common public", r"common public licen[sc]e", ("1 0",)),
    ("osl", "open software", r"open software licen[sc]e", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "academic free", r"academic free licen[sc]e", ("1 2", "2 0", "2 1", "3 0")),
    ("artistic", "artistic", r"artistic licen[sc]e", ("1 0", "2 0")),
    ("boost", "boost", r"boost software licen[sc]e", ("1 0",)),
    ("odbl", "open database", r"open database licen[sc]e", ("1 0",)),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", ("1 0", "1 1")),
    ("python", "python", r"python (?:software foundation )?licen[sc]e", ("2 0", "2")),
    ("zpl", "zope", r"zope public licen[sc]e", ("1 1", "2 0", "2 1")),
    ("php", "php", r"php licen[sc]e", ("3 0", "3 01")),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc by nc", r"cc by nc", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc by nd", r"cc by nd", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc by sa", r"cc by sa", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc by", r"cc by", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s", ("3 0", "4 0")),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike", ("3 0", "4 0")),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial", ("3 0", "4 0")),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike", ("3 0", "4 0")),
    ("cc-by", "creative commons", r"creative commons attribution", ("3 0", "4 0")),
    ("cc0", "cc0", r"cc0", ("1 0",)),
    ("mit", "mit", r"(?:the )?mit licen[sc]e", ()),
    ("isc", "isc", r"isc licen[sc]e", ()),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", ()),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: licen[sc]e)?|bsd (?:4|four) clause(?: licen[sc]e)?", ()),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: licen[sc]e)?|bsd (?:3|three) clause(?: licen[sc]e)?|(?:new|revised|modified) bsd licen[sc]e", ()),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: licen[sc]e)?|bsd (?:2|two) clause(?: licen[sc]e)?|simplified bsd licen[sc]e", ()),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e", ()),
    ("wtfpl", "wtfpl", r"wtfpl", ("2",)),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ()),
)

# Short names that mean nothing else. Those of the other families count only in a list of licenses or after "licensed under" and the like.
SHORT = ("agpl", "lgpl", "gfdl", "gpl", "mpl", "eupl", "cddl", "odbl")
GRANT = r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?"
IDENTIFIER = r"spdx licen[sc]e identifier "

# Texts without a name: label, keyword, words.
NOTICES = (
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "source and binary", r"redistribution and use in source and binary forms with or without modification"),
    ("zlib", "software is provided", r"this software is provided as is without any express or implied warranty"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain"),
    ("reserved", "rights reserved", r"(?:all|some|no) rights reserved"),
    ("proprietary", "confidential", r"proprietary and confidential|confidential and proprietary"),
    ("copyright", "copyright", r"copyright (?:c )?(?:by )?(?:19|20)[0-9]{2}"),
)


@dataclass(frozen=True)
class Rule:
    label: str | None
    keyword: str
    pattern: str
    score: float


def rules() -> list[Rule]:
    """All rules, the most specific first: grants that are denied (without a label), names with a version,
    identifiers with a version, then both without one, then plain notices."""
    versions: dict[str, list[str]] = {}
    for label, _, _, known in FAMILIES:
        versions.setdefault(label, []).extend(v for v in known if v not in versions.get(label, ()))
    named = [Rule(f"{label}-{v.replace(' ', '.')}", keyword, rf"(?:{name})(?: (?:version|v))? v?{v}", 0.9)
             for label, keyword, name, known in FAMILIES for v in known]
    short = {label: label.replace("-", " ") for label in versions}
    ids = [Rule(f"{label}-{v.replace(' ', '.')}", f" {short[label]}", rf"(?:gnu )?{short[label]}(?: version)? ?v? ?{v}", 0.9)
           for label, known in versions.items() for v in sorted(known, key=len, reverse=True)]
    plain = [Rule(label, keyword, f"(?:{name})", 0.6) for label, keyword, name, _ in FAMILIES]
    return [Rule(None, "not ", rf"not (?:be |been )?{GRANT}.*", 0.0), *named, *ids, *plain,
            *(Rule(label, f" {short[label]}", f"(?:gnu )?{short[label]}", 0.6) for label in versions),
            *(Rule(label, k, p, 0.7) for label, k, p in NOTICES)]


def stretches() -> str:
    """A pattern for the stretches that the rules are tried on: every match of a rule lies in one."""
    def any_of(parts: Iterable[str]) -> str:
        return "(?:" + "|".join(parts) + ")"

    names = [name for _, _, name, _ in FAMILIES]
    ids = sorted({label.replace("-", " ") for label, *_ in FAMILIES}, key=len, reverse=True)
    version = r"(?:(?: version)? ?v? ?[0-9]+(?: [0-9]+)?)?(?: only| or later)?"
    first = any_of([*names, *(f"(?:gnu )?{x}" for x in SHORT)]) + version
    listed = "(?:the |gnu )*" + any_of([*names, *ids]) + version
    opened = rf"(?:not (?:be |been )?)?(?:{GRANT}|{IDENTIFIER})(?:(?:either|both|any|one) (?:of )?)?{listed}"
    return rf"(?<= )(?:(?:{opened}|{first})(?: (?:or|and|with) {listed})*|{any_of(p for _, _, p in NOTICES)})(?= )"


def words_of(text: Column) -> Column:
    """Every word of ``text`` in lower case (A-Z) with one space before and one after it: ' a b '."""
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), NOT_WORD, " "))
    return F.concat(F.lit(" "), lower_ascii(plain), F.when(plain == "", "").otherwise(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _any_of(words: Column, parts: Iterable[str]) -> Column:
    return reduce(or_, (F.contains(words, F.lit(p)) for p in parts))


NOTICE = "struct<label:string,first:bigint,last:bigint,score:double>"


def judge(stretch: Column) -> Column:
    """The notices in a stretch (with a space before and after it): label, first and last word, counted from 0, and score.
    One that opens with a grant or an identifier line is surer."""
    table = F.from_json(F.lit(json.dumps([vars(r) for r in rules()])), "array<struct<label:string,keyword:string,pattern:string,score:double>>")
    opened = F.rlike(stretch, F.lit(f"^ (?:{GRANT}|{IDENTIFIER})"))

    def apply(found: Column, rule: Column) -> Column:
        def places(hits: Column) -> Column:
            gaps = F.split(stretch, pattern, -1)
            ends = running_totals(F.transform(hits, lambda h, i: (_spaces(h) + _spaces(F.get(gaps, i))).cast("int")))
            return let(ends, lambda e: F.transform(hits, lambda h, i: F.struct(
                rule.label.alias("label"), (F.get(e, i) - _spaces(h) - 1).alias("first"), (F.get(e, i) - 1).cast("bigint").alias("last"),
                F.when(opened, F.least(rule.score + 0.1, F.lit(1.0))).otherwise(rule.score).alias("score"))))

        pattern = F.concat(F.lit("(?<= )(?:"), rule.pattern, F.lit(")(?= )"))
        return let(F.regexp_extract_all(stretch, pattern, F.lit(0)), lambda hits: F.when(F.size(hits) > 0, F.concat(found, F.filter(
            places(hits), lambda p: ~F.exists(found, lambda f: (f["first"] <= p["first"]) & (p["last"] <= f["last"]))))).otherwise(found))

    return F.filter(F.aggregate(F.filter(table, lambda r: F.contains(stretch, r.keyword)), F.array().cast(f"array<{NOTICE}>"), apply),
                    lambda f: f.label.isNotNull())


def detect(words: Column) -> Column:
    """The notices in ``words`` (as from ``words_of``), in the order of their stretches: label, first and last word, and score."""
    pattern = stretches()
    stems = ["licen", "under ", "cc by", "creative commons", "cc0", "wtfpl", "bsd", "gpl", *(f" {x}" for x in SHORT if "gpl" not in x), *(k for _, k, _ in NOTICES)]

    def located(hits: Column) -> Column:
        gaps = F.split(words, pattern, -1)
        steps = let(gaps, lambda g: F.transform(hits, lambda h, i: (_spaces(h) + _spaces(F.get(g, i))).cast("int")))
        return let(running_totals(steps), lambda ends: F.flatten(F.transform(hits, lambda h, i: let(
            F.get(ends, i) - _spaces(h) - 1, lambda before: F.transform(judge(F.concat(F.lit(" "), h, F.lit(" "))), lambda f: F.struct(
                f.label.alias("label"), (f["first"] + before).alias("first"), (f["last"] + before).alias("last"), f.score.alias("score")))))))

    none = F.array().cast(f"array<{NOTICE}>")
    return F.when(_any_of(words, stems), let(F.regexp_extract_all(words, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, located(hits)).otherwise(none))).otherwise(none)


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``license``: n_words, for the phrases their number (n_base),
    first and last word and labels (base_labels), the rules' labels too (labels, sorted), the
    rules' notices with their places (notices: label, first and last word, score) and the highest score. Null and empty texts have no words and no labels. Other columns stay; one named
    ``license`` is replaced."""
    def phrase(words: Column, total: Column, text: str) -> Column:
        long = len(text.split())
        def places(parts: Column) -> Column:
            return F.struct(
                (F.size(parts) - 1).cast("long").alias("n"),
                F.when(F.size(parts) > 1, _spaces(F.element_at(parts, 1))).alias("first"),
                F.when(F.size(parts) > 1, total - _spaces(F.element_at(parts, -1)) + 1 - long).alias("last"),
                F.when(F.size(parts) > 1, PHRASES[text]).alias("label"))
        return let(F.split(words, f" {text}(?= )", -1), places)

    def whole(words: Column) -> Column:
        total = F.greatest(_spaces(words) - 1, F.lit(0))
        none = F.array().cast("array<struct<n:bigint,first:bigint,last:bigint,label:string>>")
        base = F.when(_any_of(words, PHRASES), F.array(*(phrase(words, total, p) for p in PHRASES))).otherwise(none)
        return let(base, lambda b: let(detect(words), lambda d: F.struct(
            total.alias("n_words"),
            F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x.n).alias("n_base"),
            F.array_min(F.transform(b, lambda x: x["first"])).alias("first_word"),
            F.array_max(F.transform(b, lambda x: x["last"])).alias("last_word"),
            F.array_sort(F.array_compact(F.transform(b, lambda x: x.label))).alias("base_labels"),
            F.array_sort(F.array_distinct(F.concat(F.array_compact(F.transform(b, lambda x: x.label)), F.transform(d, lambda x: x.label)))).alias("labels"),
            d.alias("notices"),
            F.greatest(F.array_max(F.transform(d, lambda x: x.score)), F.when(F.exists(b, lambda x: x.n > 0), 0.5).otherwise(0.0)).alias("score"))))

    return docs.withColumn("license", let(words_of(F.col(text_col)), whole))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document."""
    found = scan(read(spark, root, "documents").select("doc_id", "text"))
    x = F.col("license")
    return found.select("doc_id", x.n_words.alias("n_words"), x.n_base.alias("n_base"), x.first_word.alias("first_word"),
                        x.last_word.alias("last_word"), F.array_join(x.base_labels, ",").alias("base_labels"),
                        F.array_join(x.labels, ",").alias("labels"), x.score.alias("score"),
                        F.array_join(F.transform(x.notices, lambda n: F.concat_ws(":", n.label, n["first"], n["last"])), ",").alias("places"))
