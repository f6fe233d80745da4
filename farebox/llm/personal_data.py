"""Personal data in texts: known forms, and further identifiers found by their context.

Four kinds have a known form: e-mail addresses, IP addresses, card numbers that pass
the Luhn test, and phone numbers with a country code.  They seed a search for
identifiers in other forms:

1. Each text is read once.  Besides the known spans it gives everything else that
   could be an identifier (at least four digits, in one group or in neighbouring ones,
   or an "@"), each with its lexical patterns: the two words before it, and the word
   before with the word after.
2. Spark scores the graph of patterns and values in turns.  At least ``MIN_SEEDS``
   known values of a kind must support a pattern.  Known values of other kinds speak
   against it, and so do values that mostly stand in other contexts.  A value that is
   merely undecided counts little, as it may be what the search is for.  A value in no
   known form is as likely of a kind as its patterns together make it, if it has a
   fitting number of digits.  This goes on until no value joins.
3. Mentions of the values found this way become further spans.

A null text counts as empty.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize

KINDS = ("email", "ip", "card", "phone")
# The forms of local parts, domains, IP addresses, cards and phone numbers.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A token that has a digit or "@", without the punctuation around it.  It can only start where no other token goes on,
# so that long texts without blanks are read once.
TOKEN = re.compile(r"(?<![^\s\"'<>()\[\]{},;:=])[^\s\"'<>()\[\]{},;:=0-9@]*+[0-9@][^\s\"'<>()\[\]{},;:=]*+")
MARKS = "!?*#$%&|.-"
# Groups of digits that belong together if only these characters part them.
DIGITS = re.compile(r"\+?[0-9][0-9.-]*+")
GAP = re.compile(r"[ ().-]{1,3}")
# No identifier has fewer or more digits, or more characters.
FEWEST_DIGITS, MOST_DIGITS, MOST_CHARS = 4, 20, 254
CONTEXT_CHARS = 60
WORD = re.compile(r"[^\W\d_]+")

MIN_SEEDS = 5
SURE = 0.9
# Weight against a pattern of a value that nothing else is known of.
UNDECIDED = 0.1


def luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks around each "@", so that long texts without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        # The next local part can't reach back over this "@".
        free = max(free, at + 1)
        at = text.find("@", free)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(number of the kind, start, end) of all spans in known forms, in order."""
    found = [(0, a, b) for a, b in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdecimal, m[0])) <= 15]
    return found


def other_spans(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Places that could hold identifiers and touch no known span."""
    taken = sorted((a, b) for _, a, b in known)
    k, groups = 0, []
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if end - start > MOST_CHARS:
            continue
        start, end = end - len(m[0].lstrip(MARKS)), start + len(m[0].rstrip(MARKS))
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start >= end or (k < len(taken) and taken[k][0] < end):
            continue
        if DIGITS.fullmatch(text, start, end):
            if groups and not GAP.fullmatch(text, groups[-1][1], start):
                yield from numbers(text, groups)
                groups = []
            groups.append((start, end))
        elif "@" in text[start:end] or sum(map(str.isdigit, text[start:end])) >= FEWEST_DIGITS:
            yield start, end
    yield from numbers(text, groups)


def numbers(text: str, groups: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Neighbouring groups of digits as one number, or each alone if they are too many."""
    sizes = [sum(map(str.isdigit, text[a:b])) for a, b in groups]
    if sum(sizes) > MOST_DIGITS:
        yield from (group for group, size in zip(groups, sizes) if FEWEST_DIGITS <= size <= MOST_DIGITS)
    elif sum(sizes) >= FEWEST_DIGITS:
        start, end = groups[0][0], groups[-1][1]
        yield start - (text[max(0, start - 1) : start] == "(" and ")" in text[start:end]), end


def patterns(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span."""
    before = WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())[-2:]
    after = WORD.findall(text[end : end + CONTEXT_CHARS].lower())[:1]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return [*found, f"{before[-1]} _ {after[0]}"] if before and after else found


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def scan(documents: DataFrame) -> DataFrame:
    """Per row: counts and spans in known forms, and ``mentions`` of all values with their patterns."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].fillna(""):
                known = known_spans(text)
                every = known + [(-1, a, b) for a, b in other_spans(text, known)]
                mentions = [(k, a, b, text[a:b].lower(), patterns(text, a, b)) for k, a, b in every]
                base = joined(known)
                rows.append((*(sum(k == n for k, _, _ in known) for n in range(4)), hashlib.sha256(base.encode()).hexdigest(), base, mentions))
            yield pd.concat([batch[["doc_id", "row"]].reset_index(drop=True), pd.DataFrame(rows, columns=columns)], axis=1)

    columns = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "known", "mentions"]
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    mention = "mentions array<struct<kind: int, start: int, end: int, value: string, patterns: array<string>>>"
    return documents.select("doc_id", "text", F.xxhash64("text").alias("row")).mapInPandas(
        read, f"doc_id {dict(documents.dtypes)['doc_id']}, row long, {counts}, base_sha256 string, known string, {mention}"
    )


def fits(kind: Column, value: Column) -> Column:
    """Whether a value in no known form can be of a kind at all."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (
        F.when(kind == KINDS.index("email"), value.contains("@"))
        .when(kind == KINDS.index("ip"), digits.between(4, 12))
        .when(kind == KINDS.index("card"), digits.between(12, 19))
        .otherwise(digits.between(7, 15))
    )


def discovered_values(mentions: DataFrame) -> DataFrame:
    """Values in no known form that sure patterns make identifiers: ``value`` and ``kind``."""
    edges = materialize(
        mentions.select("value", "kind", F.explode("patterns").alias("pattern")).groupBy("value", "pattern").agg(F.max("kind").alias("known_kind")), "patterns"
    )
    known, undecided = edges.filter("known_kind >= 0"), edges.filter("known_kind < 0").select("value", "pattern")
    seeded = known.groupBy("pattern", F.col("known_kind").alias("kind")).agg(F.count("*").alias("seeds")).filter(F.col("seeds") >= MIN_SEEDS)
    # Only patterns with enough known values can ever be sure, so the turns work on their edges alone.
    useful = seeded.select("pattern", F.lit(True).alias("useful")).distinct()
    contexts = undecided.join(useful, "pattern", "left").groupBy("value").agg(F.count("*").alias("all"), F.count("useful").alias("useful"))
    weight = F.when(F.col("useful") * 2 < F.col("all"), 1.0).otherwise(UNDECIDED).alias("weight")
    weighed = undecided.join(useful.select("pattern"), "pattern").join(contexts.filter("useful > 0").select("value", weight), "value")
    against = (
        known.join(useful.select("pattern"), "pattern").select("pattern", F.lit(1.0).alias("weight"))
        .unionByName(weighed.select("pattern", "weight")).groupBy("pattern").agg(F.sum("weight").alias("total"))
    )
    rated = materialize(seeded.join(against, "pattern"), "patterns")
    open_edges = materialize(weighed.join(seeded.select("pattern", "kind"), "pattern").filter(fits(F.col("kind"), F.col("value"))), "patterns")
    found, before = None, 0
    while True:
        if found is None:
            sure = rated.withColumns({"more": F.lit(0.0), "less": F.lit(0.0)})
        else:
            joined_in = open_edges.join(found, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum("belief").alias("more"), F.sum("weight").alias("less"))
            sure = rated.join(joined_in, ["pattern", "kind"], "left").fillna(0.0, ["more", "less"])
        support = F.col("seeds") + F.col("more")
        sure = sure.select("pattern", "kind", (support / (F.col("total") - F.col("less") + F.col("more"))).alias("trust"))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        beliefs = open_edges.join(sure, ["pattern", "kind"]).groupBy("value", "kind").agg((1 - doubt).alias("belief"))
        found = materialize(beliefs.filter(F.col("belief") >= SURE), "patterns")
        now = found.count()
        if now <= before:
            break
        before = now
    return found.groupBy("value").agg(F.max_by("kind", F.struct("belief", -F.col("kind"))).alias("kind"))


def personal_data(documents: DataFrame) -> DataFrame:
    """Counts and spans of every row: known forms first counted alone, then all spans together."""
    scanned = materialize(scan(documents), "personal-data")
    mentions = scanned.select("doc_id", "row", F.explode("mentions").alias("m")).select("doc_id", "row", "m.*")
    found = discovered_values(mentions).withColumnRenamed("kind", "found_kind")
    more = mentions.filter("kind < 0").join(found, "value").groupBy("doc_id", "row").agg(
        F.collect_set(F.struct(F.col("found_kind").alias("kind"), "start", "end")).alias("found")
    ).withColumnsRenamed({"doc_id": "found_id", "row": "found_row"})
    own = F.transform(F.filter("mentions", lambda m: m["kind"] >= 0), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    every = F.array_join(F.transform(F.array_sort(F.concat(own, "found")), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & F.col("row").eqNullSafe(F.col("found_row"))
    return scanned.join(more, same, "left").select(
        "doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256",
        F.when(F.col("found").isNull(), F.col("known")).otherwise(every).alias("spans"),
        F.coalesce(F.size("found"), F.lit(0)).alias("n_found_by_context"),
    )
