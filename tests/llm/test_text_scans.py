"""Personal data, licenses and urls against plain Python. All data are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from kirana.llm import licenses, pii, url_trust


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15))
    return sorted((m.start(), k, m.end(), name) for k, (name, p, good) in enumerate(kinds) for m in re.finditer(p, text) if good(m.group()))


def test_personal_data_matches_plain_search(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab.@+-%_ 0123456789()😀é1234567890") for _ in range(rng.choice([5, 60, 400]))) for _ in range(400)]
    texts += ["", "a@b.c_d@e.f x@y.z@q.w", "1.2.3.4.5.6.7.8 000256.1.1.1 0001.2.3.4", "1.2.3.4 " * 2000, "7 " * 200_000, "a" * 300_000,
              "4111 1111-1111 1111", "+1 (555) 010-9999"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    for r in rows.select("i", pii.find_spans(F.col("text")).alias("s")).collect():
        found = [(s.start, s["rank"], s.end, s.kind) for s in r.s if s["rank"] < 4]
        assert found == (plain_spans(texts[r.i]) if r.i < len(texts) else []), r.i


def test_context_and_checksums_decide(spark):
    texts = ["iban GB82 WEST 1234 5698 7654 32 end", "iban GB83 WEST 1234 5698 7654 32 end", "ssn 123-45-6789", "part 123-45-6789",
             "call 555-010-9999 now", None, "token " + "ab12" * 8 + "."]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "i int, text string, spans int")
    masked = [r.text for r in pii.mask_documents(rows).orderBy("i").collect()]
    assert masked == ["iban <iban> end", texts[1], "ssn <ssn>", texts[3], "call <local_phone> now", None, "token <secret>."]


def test_account_numbers_end_before_the_next_words(spark):
    number = "GB82 WEST 1234 5698 7654 32"
    texts = {f"IBAN: {number} BIC: WESTGB22": "IBAN: <iban> BIC: WESTGB22", f"{number} BIC WESTGB22 OR {number.replace(' ', '')} EUR 20": "<iban> BIC WESTGB22 OR <iban> EUR 20",
             f"REF AB12 {number} SWIFT": "REF AB12 <iban> SWIFT", "NO93 8601 1117 947 KID 12": "<iban> KID 12", "GB83 WEST 1234 5698 7654 32 BIC": "GB83 WEST 1234 5698 7654 32 BIC"}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    assert [r.text for r in pii.mask_documents(rows).orderBy("i").collect()] == list(texts.values())
    spans = rows.where("i = 0").select(pii.find_spans(F.col("text")).alias("s")).first().s
    assert [(s.start, s.end) for s in spans if s.kind == "iban"] == [(6, 6 + len(number))]


def test_context_may_follow(spark):
    texts = {"123-45-6789 (SSN)": "<ssn> (SSN)", "555-010-9999 (mobile)": "<local_phone> (mobile)", "ab12" * 8 + " is the token": "<secret> is the token",
             "123-45-6789 (part)": "123-45-6789 (part)", "123-45-6789" + " far" * 12 + " ssn": "123-45-6789" + " far" * 12 + " ssn"}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    assert [r.text for r in pii.mask_documents(rows).orderBy("i").collect()] == list(texts.values())
    found = rows.select("i", F.size(pii.find_spans(F.col("text"))).alias("n")).orderBy("i").collect()
    assert [r.n for r in found] == [int("<" in masked) for masked in texts.values()]


def test_cards_beside_other_digits(spark):
    texts = {"card 4111 1111 1111 1111 12/26": "card <card_number> 12/26", "4111111111111111 123": "<card_number> 123", "no. 7 4111-1111-1111-1111, ok": "no. 7 <card_number>, ok",
             "4111 1111 1111 1112 12/26": "4111 1111 1111 1112 12/26", "4111 1111 1111 1111": "<card>", "1 3782 822463 10005 2": "1 <card_number> 2",
             "94111111111111111 12": "94111111111111111 12"}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    assert [r.text for r in pii.mask_documents(rows).orderBy("i").collect()] == list(texts.values())


def test_license_words_match_plain_search(spark):
    rng = random.Random(2)
    parts = ["CC", "by", "cc-by", "all", "rights", "reserved", "General", "public", "license", "é", "x!", "\n"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.choice([1, 5, 40]))) for _ in range(300)] + ["", None, "..."]
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "i int, text string, license string")
    for r in licenses.scan(rows).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.i] or "").lower())
        places = [(k, name) for p, name in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        x = r.license
        assert (x.n_words, x.n_base) == (len(words), len(places))
        assert (x.first_word, x.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert x.base_labels == sorted({n for _, n in places}) and set(x.base_labels) <= set(x.labels)


def test_specific_licenses_hide_what_they_contain(spark):
    texts = ["Licensed under the GNU Lesser General Public License, version 3.", "Released under the MIT License.",
             "Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: Apache-2.0", "a plain text on rights"]
    rows = licenses.scan(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).orderBy("i").collect()
    assert [r.license.labels for r in rows] == [["gpl", "lgpl-3"], ["mit"], ["cc-by", "cc-by-nc-4.0"], ["apache-2.0"], []]
    assert rows[0].license.score == 1.0 and rows[4].license.score == 0.0


def test_identifiers_and_abbreviations_of_licenses(spark):
    texts = {"SPDX-License-Identifier: MIT": ["mit"], "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"], "SPDX-License-Identifier: ISC": ["isc"],
             "SPDX-License-Identifier: LGPL-2.0-only": ["lgpl-2.0"], "licensed under the GPLv3": ["gpl-3"], "This is LGPL code.": ["lgpl"],
             "released under the AGPL": ["agpl"], "GNU GPL version 2": ["gpl-2"], "LGPL v2.1": ["lgpl-2.1"], "distributed under MPL 2.0": ["mpl-2.0"],
             "released under Apache 2.0": ["apache-2.0"], "Provided under MIT.": ["mit"], "an EPL match, a simple reply": []}
    rows = licenses.scan(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).orderBy("i").collect()
    assert [r.license.labels for r in rows] == list(texts.values())


def test_lists_of_licenses_and_denied_grants(spark):
    texts = {"under the BSD 3-Clause License": ["bsd-3-clause"], "Licensed under either of Apache-2.0 or MIT at your option": ["apache-2.0", "mit"],
             "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["apache-2.0", "mit"], "It is not licensed under the GPL.": [],
             "not licensed under the GPL; available under the MIT license": ["mit"], "GPL-2.0 or BSD-3-Clause": ["bsd-3-clause", "gpl-2.0"],
             "GPL 2 or GPL": ["gpl", "gpl-2"], "er kam mit dem Zug": [], "the bsd system and mit students": []}
    rows = licenses.scan(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).orderBy("i").collect()
    assert [r.license.labels for r in rows] == list(texts.values())


def test_notices_have_places(spark):
    text = "One two. " * 50 + "Licensed under the Apache License, Version 2.0. Some words. Copyright 2020, GPL or MIT."
    rows = licenses.scan(spark.createDataFrame([(text * 2,)], "text string")).collect()
    words = re.findall("[a-z0-9]+", (text * 2).lower())
    found = [(n.label, " ".join(words[n.first:n.last + 1])) for n in rows[0].license.notices]
    assert found == [("apache-2.0", "apache license version 2 0"), ("copyright", "copyright 2020"), ("gpl", "gpl"), ("mit", "mit")] * 2


def plain_notices(words):
    """The same stretches and rules by plain loops over one text of lower-case words."""
    found = []
    for stretch in re.finditer(licenses.stretches(), words):
        inside, text = [], f" {stretch.group()} "
        for rule in licenses.rules():
            for m in [m for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", text) if rule.keyword in text]:
                first = text[:m.start()].count(" ") - 1
                inside.append((rule, first, first + m.group().count(" ")))
        kept = []
        for rule, first, last in inside:
            if not any(a <= first and last <= b for r, a, b in kept if r is not rule):
                kept.append((rule, first, last))
        before = words[:stretch.start()].count(" ") - 1
        found += [(r.label, before + a, before + b) for r, a, b in kept if r.label]
    return found


def test_notices_match_plain_search(spark):
    rng = random.Random(4)
    parts = ["gnu", "general public license", "lesser", "apache", "license", "version", "2", "0", "3", "v2", "or", "and", "mit", "bsd", "clause", "licensed under the",
             "not", "cc by", "nc", "4", "spdx license identifier", "creative commons attribution", "copyright", "2020", "gpl", "gplv3", "either of", "all rights reserved"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.choice([4, 12, 60]))) for _ in range(400)]
    rows = licenses.scan(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).collect()
    for r in rows:
        assert [(n.label, n.first, n.last) for n in r.license.notices] == plain_notices(f" {texts[r.i]} "), texts[r.i]


def test_urls_and_rules(spark):
    urls = {"http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://a.example.net/de/x": ("a.example.net", "/de/x", "net/", "block"), "http://b.net": ("b.net", "", None, "allow"),
            "x": ("", "", None, "allow"), None: ("", "", None, "allow"), "a://b.org/fr/?c://d": ("b.org", "/fr/", "org/fr/", "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "://?a/b": ("", "", None, "allow"),
            "http://example.com/de/\nx": ("example.com", "/de/\nx", "example.com/de/", "block")}
    pages = spark.createDataFrame([(i, u, None, 1) for i, u in enumerate(urls)], "page_id long, url string, html string, host int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_trust.judge(pages.limit(0)).count() == 0


def test_distrust_reaches_those_who_link_to_blocked_hosts(spark):
    link = '<a href="https://{}/x">'
    pages = [(1, "http://bad.net/", ""), (2, "http://farm.example/", link.format("bad.net")), (3, "http://good.example.net/en/", link.format("fine.example")),
             (4, "http://fine.example/", link.format("other.example")), (5, "http://feeder.example/", link.format("farm.example"))]
    found = {r.page_id: r for r in url_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: r.verdict for k, r in found.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block"}
    assert found[4].trust > 0 and found[2].distrust > found[5].distrust > 0


def test_verdicts_do_not_depend_on_the_size_of_the_table(spark):
    few = spark.createDataFrame([(-1, "http://bad.net/", ""), (-2, "http://farm.example/", '<a href="http://bad.net/x">')], "page_id long, url string, html string")
    blocked = spark.range(20_000).selectExpr("id", "'http://other.net/'", "''")
    linking = spark.range(10_000).selectExpr("id", "concat('http://host', id, '.example/')", "'<a href=\"http://bad.net/\">'")
    for pages in (few, few.union(blocked).union(linking)):
        assert {r.verdict for r in url_trust.judge(pages).where("page_id < 0").collect()} == {"block"}


def test_a_bad_link_among_many_does_not_block_a_host(spark):
    link = '<a href="https://{}/x">'
    pages = [(1, "http://bad.net/", ""), (2, "http://news.example/", "".join(link.format(f"h{i}.example") for i in range(199)) + link.format("bad.net")),
             (3, "http://farm.example/", link.format("bad.net") * 3 + link.format("worse.net") + link.format("fine.example")),
             (4, "http://reader.example/", link.format("news.example")), (5, "http://worse.net/", "")]
    found = {r.page_id: r for r in url_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: r.verdict for k, r in found.items()} == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "block"}


def test_ranks_match_a_plain_iteration(spark):
    rng = random.Random(8)
    hosts = [f"h{i}" for i in range(30)]
    links = {(rng.choice(hosts), rng.choice(hosts)): rng.choice([0.5, 1.0, 3.0]) for _ in range(90)}
    trusted, blocked = set(hosts[:4]), set(hosts[4:7])
    total = {h: sum(w for (a, _), w in links.items() if a == h) for h in hosts}
    trust = {h: 0.15 * (h in trusted) for h in hosts}
    distrust = {h: float(h in blocked) for h in hosts}
    for _ in range(12):
        trust = {h: 0.15 * (h in trusted) + 0.85 * sum(trust[a] * w / total[a] for (a, b), w in links.items() if b == h) for h in hosts}
        distrust = {h: 1.0 if h in blocked else 0.85 * sum(distrust[b] * w / max(1, total[h]) for (a, b), w in links.items() if a == h) for h in hosts}
    found = {r.host: r for r in url_trust.spread_trust(
        spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "src string, dst string, weight double"),
        spark.createDataFrame([(h, h in trusted, h in blocked) for h in hosts], "host string, trusted boolean, blocked boolean")).collect()}
    for h in hosts:
        assert abs((found[h].trust if h in found else 0) - trust[h]) < 1e-9 and abs((found[h].distrust if h in found else 0) - distrust[h]) < 1e-9
