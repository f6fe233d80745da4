"""Licences named or quoted in texts, by known sentences and rules over their order.

A text is cut into sentences; each is normalised (lower case, one spelling of
"licence", no comment marks, quotes or repeated blanks) and compared with the known
licence sentences, each of which has an identifier.  A licence rule is a sequence of
identifiers: the rule matches where its sentences follow one another among the known
sentences of a text, whatever stands between them.  Rules are tried in order, longest
first, and a sentence counts for one rule only, so the parts of a full BSD text are
not also taken for the shorter ISC text.

Known sentences that complete no rule are reported as "unknown", so that no licence
statement is lost.  A null or empty text has no licence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of which every known sentence has one, in lower case; other texts are not read further.
# Single words only, as a line break may stand between two.
CLUES = r"licen[cs]e|misrepresented|wtfpl|spdx|copyright|permission|redistribut|warrant|domain|\bcc0?\b|commons|gpl|advertising|endorse|provided|reserved"

# The version of a licence and the leave to take a later one, each a few words further on at most.
VERSION = r"(?:,? (?:as published .{0,80}?)?(?:either )?v(?:ersion)? ?(?P<version>\d(?:\.\d)?))?"
LATER = r"(?P<later>(?:(?!\bgnu ).){0,80}?\b(?:or (?:\(at your option\) )?any later|or later))?"

# Licences that go by one name, as texts write it in lower case.
TITLES = {
    "academic free license": "AFL-3.0", "artistic license 2.0": "Artistic-2.0", "blue oak model license": "BlueOak-1.0.0", "boost software license": "BSL-1.0",
    "common development and distribution license": "CDDL-1.0", "european union public license": "EUPL-1.2", "microsoft public license": "MS-PL",
    "microsoft reciprocal license": "MS-RL", "mulan permissive software license": "MulanPSL-2.0", "open software license": "OSL-3.0",
    "postgresql license": "PostgreSQL", "python software foundation license": "PSF-2.0", "sil open font license": "OFL-1.1",
    "universal permissive license": "UPL-1.0", "vim license": "Vim", "wtfpl": "WTFPL", "zlib license": "Zlib", "zope public license": "ZPL-2.1",
}

# Known sentences by identifier.  Patterns may stand anywhere in a normalised sentence.
SENTENCES = {
    "agpl": r"gnu affero general public license" + VERSION + LATER,
    "lgpl": r"gnu (?:lesser|library) general public license" + VERSION + LATER,
    "gpl": r"gnu (?:general public license|gpl)" + VERSION + LATER,
    "apache": r"apache(?: software)? license(?:,? v(?:ersion)? ?\.? ?(?P<version>\d(?:\.\d)?))?",
    "gpl-short": r"\b(?P<family>[al]?)gpl(?:[ -]?(?:v(?:ersion )?)?(?P<version>[123](?:\.[01])?))?(?P<later> ?\+| or (?:\(at your option\) )?(?:any )?later)?(?![a-z0-9])",
    "apache-short": r"\bapache[ -]v?(?P<version>1\.[01]|2(?:\.0)?)\b(?!\.\d)",
    "title": rf"\b(?P<title>{'|'.join(map(re.escape, TITLES))})",
    "mpl": r"mozilla public license(?:,? v(?:ersion)?\.? ?(?P<version>\d(?:\.\d)?))?",
    "epl": r"eclipse public license(?:,? (?:- )?v(?:ersion)?\.? ?(?P<version>\d(?:\.\d)?))?",
    "cc": r"(?:\bcc[ -](?P<terms>by(?:-(?:nc|nd|sa))*)|creative commons (?P<words>attribution(?:[ -](?:noncommercial|non-commercial|noderivatives|noderivs|sharealike))*))(?:[ -](?P<version>\d\.\d))?",
    "cc0": r"\bcc0\b|creative commons zero",
    "mit-name": r"\b(?:mit|expat) license|\blicense(?: under)?:? (?:the )?mit\b",
    "bsd-name": r"\b(?:(?P<clauses>[0234])-clause )?bsd(?:[ -](?P<clauses2>[0234])-clause)? license|\bbsd-style license",
    "isc-name": r"\bisc license",
    "unlicense": r"free and unencumbered software released into the public domain",
    "public-domain": r"(?:in|into|to) the public domain",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": r"permission to use, copy, modify,? and(?: or)? distribute this software for any purpose",
    "bsd-grant": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"neither the names? of .{0,300}? may be used to endorse or promote products",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "boost-grant": r"permission is hereby granted, free of charge, to any person or organization obtaining a copy",
    "postgresql-grant": r"permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose, including commercial applications",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "as-is": r"(?:software|work) is provided .{0,60}as[ -]is",
    "reserved": r"all rights reserved",
}

# Ordered rules: licence name and the sentence identifiers that make it up.  {version}, {later} etc. come from the sentence.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant", "as-is")),
    ("ISC", ("isc-grant",)),
    ("BSL-1.0", ("boost-grant", "as-is")),
    ("BSL-1.0", ("boost-grant",)),
    ("PostgreSQL", ("postgresql-grant",)),
    ("Zlib", ("as-is", "zlib-grant", "zlib-origin")),
    ("Zlib", ("zlib-grant", "zlib-origin")),
    ("{name}", ("spdx",)),
    ("{title}", ("title",)),
    ("AGPL{version}{later}", ("agpl",)),
    ("LGPL{version}{later}", ("lgpl",)),
    ("GPL{version}{later}", ("gpl",)),
    ("{family}GPL{version}{later}", ("gpl-short",)),
    ("Apache{version}", ("apache",)),
    ("Apache{version}", ("apache-short",)),
    ("MPL{version}", ("mpl",)),
    ("EPL{version}", ("epl",)),
    ("CC-{terms}{version}", ("cc",)),
    ("CC0-1.0", ("cc0",)),
    ("MIT", ("mit-name",)),
    ("BSD{clauses}", ("bsd-name",)),
    ("ISC", ("isc-name",)),
    ("Unlicense", ("unlicense",)),
    ("public-domain", ("public-domain",)),
)
# Usual spelling of identifiers that texts give in any case.
SPDX_NAMES = ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "MPL-2.0", "EPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0", "Unlicense")
SPELLING = {name.lower(): name for name in SPDX_NAMES}
# Sentences that say nothing without others.
SILENT = {"as-is", "reserved", "zlib-origin"}

PATTERNS = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
CLUE = re.compile(CLUES, re.IGNORECASE)
# A sentence ends at a mark before white space (not inside "v. 2" or "2.0"), or at an empty line.
END = re.compile(r"(?<!\bv)(?<!\bversion)(?<!\bno)[.!?;](?=\s|$)|\n\s*\n", re.IGNORECASE)
# The licence expression of an SPDX line; what follows "with" is an exception and names no licence.
SPDX_NAME = r"[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?"
SPDX_TERM = rf"[( \t]*{SPDX_NAME}(?:[ \t]+with[ \t]+{SPDX_NAME})?(?:[ \t]*\))*"
SPDX = re.compile(rf"spdx-license-identifier:(?P<terms>{SPDX_TERM}(?:[ \t]*\b(?:and|or)\b{SPDX_TERM})*)", re.IGNORECASE)
SPDX_LICENCE = re.compile(rf"(?<![^\s()])(?!(?:and|or)\b){SPDX_NAME}(?:[ \t]+with[ \t]+{SPDX_NAME})?", re.IGNORECASE)
NOISE = re.compile(r"[\"'`*#/\\“”‘’]+|(?<!\S)--+(?!\S)|\s+")
CC_WORDS = {"attribution": "by", "noncommercial": "nc", "non-commercial": "nc", "noderivatives": "nd", "noderivs": "nd", "sharealike": "sa"}


def normalised(sentence: str) -> str:
    plain = NOISE.sub(" ", sentence.lower()).replace("licence", "license").replace("licensed", "license")
    return " ".join(plain.split())


def blanked(match: re.Match) -> str:
    return "|" * len(match[0])


def known_sentences(text: str) -> Iterator[tuple[str, dict[str, str], int, int]]:
    """Identifier, named parts, start and end of the known sentences of a text, in text order."""
    start = 0
    ends = [(m.start(), m.end()) for m in END.finditer(text)] + [(len(text), len(text))]
    for stop, after in ends:
        sentence = text[start:stop]
        if CLUE.search(sentence):
            for line in SPDX.finditer(sentence):
                for licence in SPDX_LICENCE.finditer(line["terms"]):
                    yield "spdx", {"name": licence[0].lower().split()[0]}, start + line.start(), start + line.end()
            plain = normalised(SPDX.sub(blanked, sentence))
            found = []
            for name, pattern in PATTERNS.items():
                found += [(m.start(), name, {k: v for k, v in m.groupdict().items() if v}) for m in pattern.finditer(plain)]
                if name not in SILENT:
                    plain = pattern.sub(blanked, plain)
            first = start + len(sentence) - len(sentence.lstrip())
            for _, name, parts in sorted(found, key=lambda x: x[0]):
                yield name, parts, first, stop
        start = after


def licence_name(form: str, parts: dict[str, str]) -> str:
    terms = parts.get("terms") or "-".join(CC_WORDS[w] for w in re.findall("non-commercial|[a-z]+", parts.get("words", "")) if w in CC_WORDS)
    number = parts.get("clauses") or parts.get("clauses2")
    version = parts.get("version", "")
    if version and "." not in version and not form.startswith("{name}"):
        version += ".0"
    return form.format(
        name=SPELLING.get(parts.get("name", ""), parts.get("name", "")), terms=terms.upper(), version=f"-{version}" if version else "",
        later="-or-later" if "later" in parts else "", family=parts.get("family", "").upper(), title=TITLES.get(parts.get("title"), ""), clauses=f"-{number}-Clause" if number else "",
    )


def matches(places: dict[str, list[int]], sequence: tuple[str, ...]) -> Iterator[list[int]]:
    """Places of sentences that follow one another as in ``sequence``, each used once, from the start of the text on."""
    unused = {name: iter(places.get(name, ())) for name in sequence}
    while True:
        used = []
        for name in sequence:
            place = next((k for k in unused[name] if not used or k > used[-1]), None)
            if place is None:
                return
            used.append(place)
        yield used


def licences(text: str | None) -> list[tuple[str, int, int]]:
    """Licence, start and end (code points) of each matched rule, in text order."""
    sentences = list(known_sentences(text)) if text and CLUE.search(text) else []
    places = defaultdict(list)
    for k, sentence in enumerate(sentences):
        places[sentence[0]].append(k)
    found = []
    for form, sequence in RULES:
        used = list(matches(places, sequence))
        for match in used:
            parts = {k: v for at in match for k, v in sentences[at][1].items()}
            found.append((licence_name(form, parts), sentences[match[0]][2], sentences[match[-1]][3]))
        for name, taken in zip(sequence, zip(*used)):
            places[name] = sorted(set(places[name]) - set(taken))
    found += [("unknown", *sentences[k][2:]) for name, left in places.items() if name not in SILENT for k in left]
    return sorted(set(found), key=lambda x: (x[1], x[2], x[0]))


def licence_spans(text: Column) -> Column:
    """The licences of a text with their places: array of ``licence``, ``start``, ``end``."""

    @F.pandas_udf("array<struct<licence: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(licences)

    # Only texts with a clue travel to Python.
    return scan(F.when(text.rlike(f"(?i){CLUES}"), text))


def scan_licences(documents: DataFrame) -> DataFrame:
    """One row per document: its distinct ``licences``, sorted, and where they stand."""
    found = documents.select("doc_id", licence_spans(F.col("text")).alias("spans"))
    return found.select("doc_id", F.array_sort(F.array_distinct("spans.licence")).alias("licences"), "spans")
