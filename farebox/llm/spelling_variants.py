"""Grouping the spellings of a word: each rare spelling points to a far more frequent one that is one edit away.

Words are runs of letters of at least ``LEAST_LETTERS``, found ``LEAST_COUNT`` times or more;
the letters A to Z count as their small ones.  Two words are near if one inserted, deleted
or replaced letter turns one into the other.  A word's form is its most frequent near word
(of equals the first in code-point order), if that is ``FORM_RATIO`` times as frequent; its
root is where the forms lead in the end, the word itself if it has none.

An edit changes one place, so near words agree in all letters but those of one short
piece.  Words meet in one group for each piece that may differ, which holds only words
with the same letters before and after it: no group can grow with the corpus beyond the
ways to write ``PIECE + 1`` letters.  Each group is a part of the sorted vocabulary.  For each of its words
the others are read in order, and the edit distances are computed in a band of
three cells for each letter: words keep the rows of the prefix they share with the one
before, and those that share a prefix already more than one edit away are passed over.

Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize

LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_RATIO = 10
PIECE = 3
WORD = f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FAR = 2
END = "\0" * 4

NEAR = "word string, n long, other string, other_n long"


def vocabulary(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    words = runs.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))
    return words.agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def groups(word: Column) -> Column:
    """One entry for each length of the shorter word of a pair, and for each piece that may differ there."""

    def entries(shorter: Column) -> Column:
        def entry(piece: Column) -> Column:
            before = piece * PIECE
            after = F.greatest(shorter - before - PIECE, F.lit(0))
            middle = F.length(word) - before - after
            return F.struct(
                F.xxhash64(shorter, piece, F.substring(word, F.lit(1), before), F.right(word, after)).alias("key"),
                F.substring(word, before + 1, middle).alias("middle"), (F.length(word) > shorter).alias("longer"),
            )

        return F.transform(F.sequence(F.lit(0), F.floor(shorter / PIECE).cast("int")), entry)

    length = F.length(word)
    return F.when(length > LEAST_LETTERS, F.concat(entries(length), entries(length - 1))).otherwise(entries(length))


def next_row(row: tuple[int, int, int], depth: int, letter: str, word: str) -> tuple[int, int, int]:
    """Edit distances after one more ``letter``.

    ``row`` holds those of a prefix of ``depth`` letters to the prefixes of ``word`` with one letter fewer,
    as many, and one more.  ``word`` ends in letters that match none, so that it is never too short.
    """
    fewer, same, more = row
    first = min(fewer + (word[depth - 1] != letter), same + 1)
    second = min(same + (word[depth] != letter), more + 1, first + 1)
    return first, second, min(more + (word[depth + 1] != letter), second + 1)


def near_in_order(words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of places in the sorted ``words`` whose words are exactly one edit apart."""
    shared = [0] + [len(commonprefix(pair)) for pair in zip(words, words[1:])]
    for i, word in enumerate(words):
        # Distances for each prefix of the word read last, and the length of its shortest prefix that is too far away.
        rows, too_far, common = [(FAR, 0, 1)], None, 0
        ended = word + END
        for j in range(i + 1, len(words)):
            common = min(common, shared[j])
            if too_far is not None and common >= too_far:
                continue
            other = words[j]
            del rows[common + 1:]
            too_far = None
            for depth in range(common, len(other)):
                rows.append(next_row(rows[depth], depth, other[depth], ended))
                if min(rows[-1]) > 1:
                    too_far = depth + 1
                    break
            common = len(rows) - 1
            longer = len(word) - len(other)
            if too_far is None and abs(longer) <= 1 and rows[-1][longer + 1] == 1:
                yield i, j


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, both ways round, from groups that come one after the other and sorted."""

    def pairs(group: list[tuple]) -> Iterator[tuple]:
        for i, j in near_in_order([r[1] for r in group]):
            (_, a, a_long, word, n), (_, b, b_long, other, other_n) = group[i], group[j]
            # Two words of the greater length meet elsewhere; so do those that differ only after this piece.
            if not (a_long and b_long) and len(commonprefix((a, b))) < PIECE:
                yield word, n, other, other_n
                yield other, other_n, word, n

    def record(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * 4
        types = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n", "other", "other_n"])

    group: list[tuple] = []
    for batch in batches:
        found: list[tuple] = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "middle", "longer", "word", "n"))):
            if group and group[0][0] != row[0]:
                if len(group) > 1:
                    found += pairs(group)
                group = []
            group.append(row)
        yield record(found)
    yield record(list(pairs(group)))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms of ``forms`` (``word``, ``form``) lead in the end.

    Each form is ``FORM_RATIO`` times as frequent as the one before, so a chain has few links.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    links = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    while not roots.join(links, "root", "left_semi").isEmpty():
        roots = materialize(roots.join(links, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, how many near words it has, and how frequent its form is."""
    words = materialize(vocabulary(documents), "vocabulary")
    grouped = words.select("word", "n", F.explode(groups(F.col("word"))).alias("group")).select("group.*", "word", "n")
    near = grouped.repartition("key").sortWithinPartitions("key", "middle").mapInArrow(near_words, NEAR)
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    near = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    has_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    near = materialize(near.select(
        "word", "n_near", F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")
    ), "near-words")
    roots = follow(near.filter("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
