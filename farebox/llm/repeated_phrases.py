"""Removing every run of words that already occurs earlier in a corpus.

A phrase is ``PHRASE_WORDS`` consecutive words of one document.  A word leaves its
document if it lies in a phrase that also starts earlier: in a document with a smaller
id (missing ids last), or further up in the same one.

1. Each phrase has an anchor: of the short word sequences in it, the one with the
   smallest hash.  Equal phrases have equal anchors, and neighbouring phrases mostly share
   one, so few anchors stand for all phrases.  Those found only once are dropped.
2. The phrases around the other anchors, joined to passages, meet in one shard of the
   corpus for each anchor.  Their words are compared there: phrases found twice are
   compiled into an Aho-Corasick automaton over words, and all passages of the shard
   stream through it, which gives every place of every repeated phrase.

The work grows with the corpus, as a passage only meets the automaton of its own shard.
Passages that many documents share are gathered within each batch of documents first, so a
shard gets them once for each batch.

Rows with the same id and text count as one document.  A null text has no words and
stays null; a document with fewer words than a phrase stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.word_numbers import numbered

PHRASE_WORDS = 20
ANCHOR_WORDS = 8
# Passages whose phrases share one automaton, more only where one anchor has more.
SHARD_PASSAGES = 20_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def anchors(words: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of phrases with the same anchor: its hash, and the first and last phrase by their first word."""
    phrases = len(words) - PHRASE_WORDS + 1
    if phrases < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    word_hashes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    short = len(words) - ANCHOR_WORDS + 1
    values = np.zeros(short, np.uint64)
    for i in range(ANCHOR_WORDS):
        values = values * np.uint64(0x9E3779B97F4A7C15) + word_hashes[i:i + short]
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The upper half orders by hash, the lower half by place.
    least = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(short, dtype=np.uint64)
    width, reach = 1, PHRASE_WORDS - ANCHOR_WORDS + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    last = np.concatenate([first[1:] - 1, [phrases - 1]])
    return values[place[first]].view(np.int64), first, last


def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor of a batch with the documents that have it, once for each place."""
    for batch in batches:
        hashes = WordHashes()
        found = [anchors((text or "").encode().split(), hashes)[0] for text in batch.column("text").to_pylist()]
        rows = np.repeat(batch.column("row").to_numpy(), [len(f) for f in found])
        values = np.concatenate(found) if found else np.empty(0, np.int64)
        order = np.argsort(values, kind="stable")
        values, rows = values[order], rows[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(values[starts], pa.int64()), lists], ["anchor", "rows"])


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages around repeated anchors; one that an earlier document of the batch has comes without its words."""
    for batch in batches:
        hashes, seen = WordHashes(), set()
        out = {name: [] for name in ("shard", "doc_id", "row", "first", "last", "passage")}
        docs = sorted(batch.to_pylist(), key=lambda d: (d["doc_id"] is None, d["doc_id"] or 0, d["row"]))
        for before, doc in zip([None, *docs], docs):
            if before and before["row"] == doc["row"]:
                continue
            words = doc["text"].encode().split()
            values, first, last = anchors(words, hashes)
            repeated = np.isin(values, np.array(doc["repeated"], np.int64))
            for anchor, a, b in zip(values[repeated].tolist(), first[repeated].tolist(), last[repeated].tolist()):
                passage = b" ".join(words[a:b + PHRASE_WORDS])
                known = passage in seen
                seen.add(passage)
                # Without words, any shard will do.
                row = (doc["row"] if known else anchor, doc["doc_id"], doc["row"], a, b, None if known else passage)
                for name, value in zip(out, row):
                    out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, pa.schema([
            ("shard", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64()), ("first", pa.int64()), ("last", pa.int64()),
            ("passage", pa.binary()),
        ]))


def phrase_hashes(numbers: np.ndarray) -> np.ndarray:
    """A hash of every ``PHRASE_WORDS`` numbers in a row."""
    values = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(31)
    total = np.zeros(max(len(values) - PHRASE_WORDS + 1, 0), np.uint64)
    for i in range(PHRASE_WORDS):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + values[i:i + len(total)]
    return total


def later_phrases(passages: list[bytes]) -> list[list[int]]:
    """For each passage, in corpus order, the phrases that start earlier too, by their first word in the passage.

    Hashes tell which phrases may be repeated; the automaton compares the words.
    """
    words = [p.split(b" ") for p in passages]
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    numbers = numbered(words, sizes)
    of_passage = np.repeat(np.arange(len(words)), np.maximum(sizes - PHRASE_WORDS + 1, 0))
    place = np.arange(len(of_passage)) + (starts - np.cumsum(sizes - PHRASE_WORDS + 1) + sizes - PHRASE_WORDS + 1)[of_passage]
    _, first, same, counts = np.unique(phrase_hashes(numbers)[place], return_index=True, return_inverse=True, return_counts=True)

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for at in place[first[counts > 1]].tolist():
        automaton.add_word(tuple(numbers[at:at + PHRASE_WORDS].tolist()), at)
    found: list[list[int]] = [[] for _ in passages]
    if len(automaton):
        automaton.make_automaton()
        for k in np.unique(of_passage[counts[same] > 1]).tolist():
            start = int(starts[k])
            ends = automaton.iter(tuple(numbers[start:start + sizes[k]].tolist()))
            found[k] = [i for i, at in ((end - PHRASE_WORDS + 1, at) for end, at in ends) if at < start + i]
    return found


def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words to remove, as ranges, from passages that come by shard and in corpus order."""

    def removed(rows: list[tuple]) -> pa.RecordBatch:
        new: dict[bytes, tuple[int, int]] = {}
        out = []
        for _, row, first, last, passage in rows:
            if passage is None or passage in new:
                out.append((row, first, last + PHRASE_WORDS))
            else:
                new[passage] = row, first
        for (row, first), starts in zip(new.values(), later_phrases(list(new))):
            for i, start in enumerate(starts):
                if i and start == starts[i - 1] + 1:
                    out[-1] = (row, out[-1][1], first + start + PHRASE_WORDS)
                else:
                    out.append((row, first + start, first + start + PHRASE_WORDS))
        columns = list(zip(*out)) if out else [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "from", "to"])

    waiting: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "row", "first", "last", "passage"))):
            if len(waiting) >= SHARD_PASSAGES and row[0] != waiting[-1][0]:
                yield removed(waiting)
                waiting = []
            waiting.append(row)
    yield removed(waiting)


def remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words left of each text."""
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            words = (text or "").encode().split()
            stays = np.ones(len(words), bool)
            for r in ranges or []:
                stays[r["from"]:r["to"]] = False
            left = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
            kept.append(None if text is None else b" ".join(left).decode())
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def without_repeated_phrases(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, and the ``text`` left, its words joined by single spaces."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key())
    anchored = texts.select("row", "text").mapInArrow(count_anchors, "anchor long, rows array<long>")
    places = F.sum(F.size("rows")).over(Window.partitionBy("anchor"))
    repeated = anchored.withColumn("places", places).filter("places > 1").select("anchor", F.explode("rows").alias("row"))
    repeated = repeated.groupBy("row").agg(F.collect_set("anchor").alias("repeated"))

    passages = texts.join(repeated, "row").select("doc_id", "row", "text", "repeated").mapInArrow(
        cut_passages, "shard long, doc_id long, row long, first long, last long, passage binary"
    )
    in_order = passages.repartition("shard").sortWithinPartitions("shard", F.col("doc_id").asc_nulls_last(), "row", "first")
    ranges = in_order.mapInArrow(locate, "row long, from long, to long").groupBy("row").agg(
        F.collect_list(F.struct("from", "to")).alias("ranges")
    )
    return texts.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        remove_words, "doc_id long, n_words long, n_removed long, text string"
    )
