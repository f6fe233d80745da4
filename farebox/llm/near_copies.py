"""Near copies by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; two documents are linked when at most three of them
differ, and a group holds all documents that links connect.

Candidates come from keys that linked fingerprints are sure to share.  The 64
bits are four blocks of 16.  Three differing bits leave at least one block
untouched, and for some untouched block at most two of them fall into the 23
bits that follow it (cyclically): if only one block is untouched, the others
hold one each; if two or more are, one of these has the other, or the less
changed neighbours, right behind it.  The binary Golay code maps 23 bits to
their nearest codeword.  Each fingerprint gives the codewords nearest to those
bits and to every one-bit change of them, at most six.  Bits that differ in two
places have a word in between, one change from both, so they share its codeword.
A key is thus: block number, block value, codeword number (30 bits).

Documents with one fingerprint are folded first, so a text with any number of
copies counts once.  Within a key, members are compared in a search that drops
each member once it is reached and yields a spanning forest, never all pairs.

Null texts count as empty; texts without words have fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize

MAX_BITS = 3
SEED = 42
# Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
# Shingles whose bits are counted at once, to bound the memory of a long text.
COUNTED_AT_ONCE = 1 << 17
# Largest key whose members are compared by shifting columns instead of a search.
SMALL_KEY = 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number: bit b is set if it is in over half the shingle hashes."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(shingle_words)))) if len(found) >= shingle_words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        octets = hashes[at : at + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle_words) for t in texts), np.int64, len(texts)))

    return of(text)


def codeword_number(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the number (12 bits) of the codeword within three bits of it."""
    high, errors = _golay_tables()
    return (words ^ errors[(words & 0x7FF) ^ high[words >> 11]]) >> 11


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error that each remainder stands for."""

    def remainder(words: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            words = words ^ ((words >> bit) & 1) * np.uint32(GOLAY << (bit - 11))
        return words

    one = np.append(np.uint32(0), np.uint32(1) << np.arange(23, dtype=np.uint32))
    up_to_three = np.unique(one[:, None, None] ^ one[None, :, None] ^ one[None, None, :])
    errors = np.zeros(1 << 11, np.uint32)
    errors[remainder(up_to_three)] = up_to_three
    return remainder(np.arange(1 << 12, dtype=np.uint32) << 11), errors


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's keys, with the fingerprint again beside each key."""
    flips = np.append(np.uint32(0), np.uint32(1) << np.arange(23, dtype=np.uint32))
    keys, owners = [], []
    for block in range(4):
        turned = np.uint64(16 * block)
        turn = (fingerprints >> turned) | (fingerprints << (np.uint64(64) - turned)) if block else fingerprints
        after = ((turn >> np.uint64(16)) & np.uint64((1 << 23) - 1)).astype(np.uint32)
        near = np.sort(codeword_number(after[:, None] ^ flips), axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, _ = np.nonzero(new)
        exact = (turn[row] & np.uint64(0xFFFF)).astype(np.int64)
        keys.append((block << 28) | (exact << 12) | near[new].astype(np.int64))
        owners.append(fingerprints[row])
    return np.concatenate(keys), np.concatenate(owners)


def _forest(members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members that links within this key connect."""
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            member = reached.pop()
            near = np.bitwise_count(rest ^ member) <= MAX_BITS
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                yield np.full(len(found), member), found


def _links(keys: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between members of equal keys; the rows are sorted by key."""
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    size = np.diff(np.append(start, len(keys)))
    left, right = [members[:0]], [members[:0]]
    small = np.repeat(size <= SMALL_KEY, size)
    few, same = members[small], keys[small]
    for shift in range(1, SMALL_KEY):
        near = (same[shift:] == same[:-shift]) & (np.bitwise_count(few[shift:] ^ few[:-shift]) <= MAX_BITS)
        left.append(few[:-shift][near])
        right.append(few[shift:][near])
    for at in np.flatnonzero(size > SMALL_KEY):
        for a, b in _forest(members[start[at] : start[at] + size[at]]):
            left.append(a)
            right.append(b)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of column ``fingerprint`` into their groups."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, owners = search_keys(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": owners.view(np.int64)})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, members = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy(np.int64)])
            members = np.concatenate([members, batch["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done:
                a, b = _links(keys[:done], members[:done])
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
                keys, members = keys[done:], members[done:]
        if len(keys):
            a, b = _links(keys, members)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        fingerprints.select("fingerprint")
        .mapInPandas(keyed, "key long, fingerprint long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(linked, "a long, b long")
        .distinct()
    )


def smallest_connected(links: DataFrame) -> DataFrame:
    """For each ``a``/``b`` id of the links, the smallest id it is connected with (``id``, ``smallest``).

    Alternates two steps until nothing changes: every id hands its smallest
    neighbour first to its larger, then to its smaller neighbours.  The number
    of rounds grows with the logarithm of a group's size.
    """
    pairs = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "links"
    )
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("smallest"))
        seen = state
        both = pairs.union(pairs.select(F.col("v"), F.col("u"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("low"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))
        )).alias("p")).select("p.*").filter("u <> v").distinct()
        pairs = materialize(smaller, "links")


def near_copy_groups(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``): its fingerprint and its group.

    ``component_id`` is the smallest ``doc_id`` of the group.  Rows without a
    ``doc_id`` join the group of their text but never name one.
    """
    marked = materialize(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    texts = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = smallest_connected(fingerprint_links(texts))
    rooted = texts.join(groups, texts["fingerprint"] == groups["id"], "left").select(
        "fingerprint", "first_id", F.coalesce("smallest", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
