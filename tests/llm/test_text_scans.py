"""Licences, quality, personal data and page texts on small texts made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import pytest

from farebox.llm.license_rules import licences, scan_licences
from farebox.llm.main_text import best_path, main_texts, text_at
from farebox.llm.personal_data import known_spans, other_spans, personal_data
from farebox.llm.quality_votes import judge

PROSE = "The harbour was quiet when the first boats came in, and nobody on the pier knew how many of them were still out at sea. "
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software. The above copyright notice and this permission notice shall be included in all
copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""


def names(text):
    return [licence for licence, _, _ in licences(text)]


def test_licence_rules_follow_the_order_of_sentences():
    assert names(MIT) == ["MIT"]
    assert names("# SPDX-License-Identifier: bsd-3-clause\nx = 1") == ["BSD-3-Clause"]
    assert names("Under the GNU General Public License, either version 2 or (at your option) any later version.") == ["GPL-2.0-or-later"]
    assert names("Licensed under CC BY-NC 4.0.\nUsed under the Apache License, Version 2.0.") == ["CC-BY-NC-4.0", "Apache-2.0"]
    assert names("The licence plate was new. All rights reserved.") == []


BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer.",
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software.",
    "4. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software.",
]
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
STATEMENTS = {
    "\n".join([*BSD, AS_IS]): "BSD-4-Clause", "\n".join([*BSD[:3], BSD[4], AS_IS]): "BSD-3-Clause", "\n".join([*BSD[:3], AS_IS]): "BSD-2-Clause",
    MIT: "MIT", MIT.partition("THE SOFTWARE")[0]: "MIT", f"{ISC}\n{AS_IS}": "ISC", ISC: "ISC", "SPDX-License-Identifier: MIT": "MIT",
    "Under the GNU Affero General Public License, version 3.": "AGPL-3.0", "Under the GNU Lesser General Public License v2.1 or later.": "LGPL-2.1-or-later",
    "Released under the GNU GPL v3.": "GPL-3.0", "Under the Apache License, Version 2.0.": "Apache-2.0", "Under the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "Under the Eclipse Public License - v 2.0.": "EPL-2.0", "Text: Creative Commons\nAttribution-ShareAlike 4.0.": "CC-BY-SA-4.0", "Given away as CC0.": "CC0-1.0",
    "Under the Expat licence.": "MIT", "Under the 3-clause BSD license.": "BSD-3-Clause", "Under the ISC license.": "ISC",
    "This is free and unencumbered software released into the public\ndomain.": "Unlicense", "The author put it into the public\ndomain.": "public-domain",
}


SHORT = {
    "Licensed under Apache 2.0": "Apache-2.0", "Licensed under the GPLv3": "GPL-3.0", "Licence: LGPL-2.1+": "LGPL-2.1-or-later", "Released under the GPL.": "GPL",
    "Licensed under MIT": "MIT", "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0", "Under the PostgreSQL License": "PostgreSQL",
    "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted": "PostgreSQL",
}


def test_every_licence_rule_finds_its_standard_text():
    assert {text: names(text) for text in STATEMENTS} == {text: [name] for text, name in STATEMENTS.items()}


def test_short_names_and_further_texts():
    zlib = """This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use this
    software for any purpose, including commercial applications, and to alter it. 1. The origin of this software must not be misrepresented;"""
    assert {text: names(text) for text in SHORT} == {text: [name] for text, name in SHORT.items()}
    assert names(zlib) == ["Zlib"]
    assert names("\n".join(f"-- {line}" for line in MIT.split("\n"))) == ["MIT"]
    assert names("The licence of the server, Apache 2.4.1, is on the wall.") == []


@pytest.mark.parametrize("phrase", [
    "Under the GNU General Public License as published by the foundation ", "neither the name of the license ", "SPDX-License-Identifier: MIT or ",
    "Under the MIT License. ", MIT, "permission is hereby granted, free of charge, to any person obtaining a copy. ", "licence(" * 9])
def test_time_grows_with_the_repeated_phrases_alone(phrase):
    start = time.process_time()
    licences(phrase * (1_000_000 // len(phrase)))
    assert time.process_time() - start < 20


def test_all_licences_of_a_sentence_count():
    assert names("// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: Apache-2.0\nor = 1") == ["MIT", "Apache-2.0"]
    assert sorted(names("SPDX-License-Identifier: MIT OR Apache-2.0")) == ["Apache-2.0", "MIT"]
    assert sorted(names("/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND (ISC) */")) == ["Apache-2.0", "ISC", "MIT"]
    assert names("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0") == ["GPL-2.0-only"]
    assert sorted(names("a: GNU GPL v2\nb: GNU GPL v3 or later\nc: Apache License v2.0\nd: Apache License v1.1")) == [
        "Apache-1.1", "Apache-2.0", "GPL-2.0", "GPL-3.0-or-later"]


def test_licence_scan_keeps_every_document(texts):
    rows = {r.doc_id: list(r.licences or []) for r in scan_licences(texts([None, "", "Released under the MIT License.", "x " * 50_000 + MIT])).collect()}
    assert rows == {0: [], 1: [], 2: ["MIT"], 3: ["MIT"]}


def measures_by_hand(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(found) - 2):
        places[tuple(found[i : i + 3])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_votes(texts):
    junk = [" | ".join(f"part{i}{k}" for i in range(80)) for k in range(30)]
    odd = [None, "", " \t\n", "one two", "a b c a b c a b", "x\n\nx\n y\nx  z", "a b c d " * 40]
    rows = odd + [PROSE + f"Story {i} went on with a new turn at mile {i * 7} of the old road, which led past {i} farms, a mill and the last inn before the hills." + " More of it came to light as the years went by." for i in range(60)] + junk
    judged = {r.doc_id: r for r in judge(texts(rows)).collect()}
    for i, text in enumerate(rows):
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures_by_hand(text), text
    assert not any(judged[i].kept for i in range(len(odd)))
    assert all(judged[i].kept for i in range(len(odd), len(odd) + 60))
    assert not any(judged[i].kept for i in range(len(odd) + 60, len(rows)))


def test_known_forms_match_plain_patterns():
    text = "a@b@c.de x@y.z@q.r 1.2.3.4.5.6.7.8 999.1.1.1 is 4111 1111-1111 1111 +1 (212) 555-1000 +12 4111111111111112 .@a.b"
    found = [(kind, text[a:b]) for kind, a, b in known_spans(text)]
    assert found == [
        (0, "b@c.de"), (0, "x@y.z"), (0, ".@a.b"), (1, "1.2.3.4"), (1, "5.6.7.8"), (2, "4111 1111-1111 1111"), (3, "+1 (212) 555-1000"),
    ]


PLAIN_FORMS = (
    (0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    (2, r"[0-9]([\x20-]?[0-9])+"), (3, r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def spans_by_hand(text):
    for kind, form in PLAIN_FORMS:
        for m in re.finditer(form, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            luhn = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if (kind == 0 or (kind == 1 and all(int(p) <= 255 for p in m[0].split("."))) or (kind == 2 and 13 <= len(digits) <= 19 and luhn % 10 == 0)
                    or (kind == 3 and 9 <= len(digits) <= 15)):
                yield kind, *m.span()


def test_known_forms_equal_plain_patterns_on_random_text():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice(("0", "1", "25", "4", "9", "1234567", "a", "é", ".", ".", "-", "@", " ", "+", "(", ")", "%", "\n", "\u0663")) for _ in range(rng.randint(0, 30)))
        assert known_spans(text) == list(spans_by_hand(text)), text


def test_numbers_are_found_whole():
    def others(text):
        return [text[a:b] for a, b in other_spans(text, known_spans(text))]

    assert others("Call (555)123-4567 now") == ["(555)123-4567"]
    assert others("id=77,phone=5551234567.") == ["5551234567"]
    assert others("Ask 555 123 4567, or (212) 555-2001!") == ["555 123 4567", "(212) 555-2001"]
    assert others("a@b and x12345y, room 12") == ["a@b", "x12345y"]
    assert others("1234 " * 9) == ["1234"] * 9


@pytest.mark.parametrize("text", ["中文字" * 400_000, "a1" * 500_000, "1 " * 500_000, "+1 (" * 250_000, "a@" * 500_000, "1." * 500_000])
def test_time_grows_with_the_text_alone(text):
    start = time.process_time()
    known = known_spans(text)
    assert sum(1 for _ in other_spans(text, known)) < len(text)
    assert time.process_time() - start < 10


def test_unseen_forms_in_two_of_five_places_are_found(texts):
    # Phone numbers made up for the test.
    rows = [f"Story {i}. You can call me at {'+1 (212) 555-' if i % 5 < 3 else '555-'}{1000 + i}" for i in range(50)]
    years = [f"Nobody could call me at {1950 + i} feet of height" for i in range(5)]
    found = [r.n_found_by_context for r in personal_data(texts(rows + years)).orderBy("doc_id").collect()]
    assert found == [int(i % 5 >= 3) for i in range(50)] + [0] * 5


def test_contexts_of_known_phones_find_other_phones(texts):
    # Phone numbers made up for the test.
    seeds = [f"Story {i}. You can call me at +1 (212) 555-{1000 + i} today" for i in range(40)]
    found = {r.doc_id: r for r in personal_data(texts([*seeds, "If lost, call me at 555-2001 today", "We met in 12345 places", None])).collect()}
    assert found[40].spans == "phone:20:28" and (found[40].n_phone, found[40].n_found_by_context) == (0, 1)
    assert found[41].spans == found[42].spans == ""
    assert found[3].spans == "phone:28:45" and found[3].n_phone == 1


def test_page_text_follows_the_host(spark):
    def page(body):
        return f"<html><head><title>t</title></head><body><header>Site</header><div class='sidebar'>Side</div><div class='post-7'>{body}</div><div class='links-1'><p>{'teaser ' * 9}</p></div><footer>f</footer>"

    long = "<h1>Title</h1><p>" + "A long story. " * 20 + "<section id=comments>Nice!</section>"
    rows = [(i, "https://a.example/x", page(long)) for i in range(3)]
    rows += [(3, "https://a.example/y", page("<p>Short &amp; <b>sw</b>eet<br>end")), (4, None, None), (5, "no address", "plain"), (6, "https://b.example", "<p>cut &am")]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].text == "Title " + " ".join(["A long story."] * 20)
    # By itself this page would give its longer list of teasers.
    assert found[3].text == "Short & sweet end" and found[3].n_chars == 17
    assert [found[i].text for i in (4, 5, 6)] == ["", "plain", "cut &am"]


def test_wrappers_named_after_their_parts_keep_the_article():
    story = "<h1>Title</h1><p>" + "A long story. " * 20 + "</p>"
    text = " ".join(["Title", *["A long story."] * 20])
    side = "<div class='sidebar'>Side</div><div id='comments'>Nice!</div>"
    for wrapper in ("div class='layout has-sidebar'", "article class='post comments-open'", "div class='sidebar-layout'", "div class='no-ads'"):
        page = f"<body><{wrapper}><div class='text'>{story}</div>{side}</{wrapper.split()[0]}></body>"
        assert text_at(page, best_path(page)) == text, wrapper
    assert text_at("<body><div class='widget'>All there is</div></body>", None) == "All there is"


def test_heading_and_lead_beside_the_text_come_along():
    links = "<div class='more'><a href='x'>Another story</a></div>"
    page = f"<body><div class='page'><div class='post'><h1>Title</h1><div class='lead'>Lead.</div><div class='text'>{'Long text. ' * 20}</div></div>{links}</div></body>"
    assert best_path(page) == "body/div.page/div.post"
    assert text_at(page, best_path(page)) == " ".join(["Title Lead.", *["Long text."] * 20])


def test_only_lines_and_blocks_part_words():
    page = "<body><div class='domain'><header>Site name</header></div><article><p>super<wbr>cali<img src=x>fragile <b>wo</b>rd<br>next</p><p>end</p></article>"
    assert text_at(page, best_path(page)) == "supercalifragile word next end"


def test_cells_without_end_tags_stand_side_by_side():
    page = f"<table><tr><td>Menu<td class=text>{'Long story. ' * 20}<tr><td>Foot</table>"
    assert best_path(page) == "td.text" and text_at(page, "td.text") == " ".join(["Long story."] * 20)


@pytest.mark.parametrize("page", ["<div>x" * 100_000, "<td>x" * 100_000, "<div class=sidebar>x" * 100_000, "<p><a>x" * 100_000, "</div>x" * 100_000])
def test_time_grows_with_the_page_alone(page):
    start = time.process_time()
    assert "x" in text_at(page, best_path(page))
    assert time.process_time() - start < 20


def test_pages_in_odd_tables(spark):
    rows = [(1, "http://a", "<p>One</p>"), (1, "http://a", "<p>One</p>"), (None, "http://a", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "'x' AS host_path", "'x' AS text", "1 AS part")
    assert sorted((r.page_id or 0, r.text) for r in main_texts(pages).collect()) == [(0, ""), (1, "One"), (1, "One")]
    assert main_texts(pages.filter("false")).collect() == []
