"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from farebox.llm.spelling_variants import near_in_order, spelling_variants


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_definition(texts: list[str | None]) -> set[tuple]:
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((o for o in words if is_near(w, o)), key=lambda o: (-words[o], o)) for w in words}
    forms = {w: o[0] for w, o in near.items() if o and words[o[0]] >= 10 * words[w]}
    rows = set()
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, forms.get(w), root, n, len(near[w]), words.get(forms.get(w))))
    return rows


def edited(rng: random.Random, word: str) -> str:
    i = rng.randrange(len(word) + 1)
    letter = rng.choice("abé")
    return rng.choice([word[:i] + letter + word[i:], word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:]])


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(6, 12))) for _ in range(40)]
    texts: list[str | None] = [None, "", "short words only", "ABABABAB ababababa"]
    for k, word in enumerate(words):
        once, twice = edited(rng, word), edited(rng, edited(rng, word))
        times = rng.choice([2, 30, 400])
        texts.append(" ".join([word] * times + [once.upper().replace("É", "é")] * max(times // 10, 2) + [twice] * 2) + "1x")
    got = {tuple(r) for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)).collect()}
    assert got == by_definition(texts)


def test_chains_of_forms_end_at_the_root(spark):
    text = " ".join(["notebook"] * 300 + ["notebok"] * 30 + ["notebokk"] * 3 + ["unrelated"] * 2)
    docs = spark.createDataFrame([(text, "x")], "text string, word string").withColumn("n", F.lit("x"))
    got = {r["word"]: (r["form"], r["root"]) for r in spelling_variants(docs).collect()}
    assert got == {"notebook": (None, "notebook"), "notebok": ("notebook", "notebook"), "unrelated": (None, "unrelated"),
                   "notebokk": ("notebook", "notebook")}
    assert spelling_variants(docs.filter("false")).collect() == []


def test_sorted_words_one_edit_apart():
    rng = random.Random(3)
    for _ in range(300):
        words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(7))) for _ in range(12)})
        pairs = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and is_near(a, b)]
        assert list(near_in_order(words)) == pairs
