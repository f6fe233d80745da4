"""Stretches of words that repeat with a fixed period, as loops of generated text do.

A run is a stretch of ``LEAST_WORDS`` words or more in which words one period apart are
equal, at least ``LEAST_TURNS`` periods long, and which no neighbouring word extends.  Its
period is the smallest one that the stretch has.

* Periods below ``SHORTEST_SCALE`` are found by comparing the text with itself, moved by
  each of them.
* Longer ones are looked for at scales ``w`` = 16, 32, 64 and so on, each for periods from
  ``w`` to ``2w - 1``.  The minimizer of a window of ``w`` word sequences is the one with the
  smallest hash.  Inside a run, windows one period apart have their minimizer at the same
  place, so every ``w``-th window is compared with those one possible period further on.
  Equal ones are seeds, which grow word by word as far as the period holds.

The documents of a batch are searched together, and each scale only takes those long
enough for it.  The time is near-linear in the words of a text, also where it is one loop.

A null text has no words and no runs and stays null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.word_numbers import numbered

LEAST_WORDS = 6
LEAST_TURNS = 4
SHORTEST_SCALE = 16
# Words that are hashed together at each place.
SEQUENCE = 4
# Words of a seed compared before it grows.
SAMPLE = 8

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def same_from(x: np.ndarray, at: int, period: int) -> int:
    """The end of the words from ``at`` on that equal those one period later."""
    step = 64
    while True:
        later = x[at + period:at + period + step]
        differ = x[at:at + len(later)] != later
        if differ.any():
            return at + int(differ.argmax())
        at += len(later)
        if len(later) < step:
            return at
        step *= 2


def same_before(x: np.ndarray, at: int, period: int) -> int:
    """The start of the words up to ``at`` that equal those one period later."""
    step = 64
    while at:
        low = max(at - step, 0)
        differ = x[low:at] != x[low + period:at + period]
        if differ.any():
            return at - int(differ[::-1].argmax())
        at, step = low, step * 2
    return 0


def has_smaller_period(x: np.ndarray, start: int, period: int) -> bool:
    """Whether the repeated words are themselves a repetition."""
    return any(
        period % p == 0 and np.array_equal(x[start:start + period], x[start + p:start + p + period]) for p in range(1, period // 2 + 1)
    )


class Runs:
    """Runs found so far in the words ``x``, and for every word the furthest end of a run that holds it."""

    def __init__(self, x: np.ndarray):
        self.x, self.found, self.reach = x, [], np.zeros(len(x), np.int64)

    def add(self, start: int, end: int, period: int) -> None:
        """Take the stretch from ``start`` to ``end`` if it is a run."""
        if end - start >= max(LEAST_WORDS, LEAST_TURNS * period) and not has_smaller_period(self.x, start, period):
            self.found.append((start, end - start, period))
            np.maximum(self.reach[start:end], end, out=self.reach[start:end])


def find_short_periods(runs: Runs, longest_text: int) -> None:
    """Compare all words with those 1, 2, ... places later."""
    for period in range(1, min(SHORTEST_SCALE - 1, longest_text // LEAST_TURNS) + 1):
        same = np.zeros(max(len(runs.x) - period, 0) + 2, np.int8)
        same[1:-1] = runs.x[:-period] == runs.x[period:]
        edges = np.flatnonzero(np.diff(same))
        starts, ends = edges[::2], edges[1::2] + period
        for k in np.flatnonzero(ends - starts >= max(LEAST_WORDS, LEAST_TURNS * period)).tolist():
            runs.add(int(starts[k]), int(ends[k]), period)


def seeds(x: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows whose minimizer returns at the same place between ``scale`` and ``2 * scale - 1`` words later."""
    values = np.zeros(len(x) - SEQUENCE + 1, np.uint64)
    for i in range(SEQUENCE):
        values = (values ^ x[i:i + len(values)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        values ^= values >> np.uint64(32)
    place = np.arange(len(values), dtype=np.uint64)
    # The upper half orders by hash, the lower half by place.
    least = (values << np.uint64(32)) | place
    width = 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = least - place[:len(least)]
    windows = least[:len(least) // scale * scale].reshape(-1, scale)
    at, more = np.nonzero(windows[1:] == windows[:-1, :1])
    return at * scale, more + scale


def find_long_periods(runs: Runs, sizes: np.ndarray) -> None:
    """Grow the seeds of every scale that a text has room for."""
    scale = SHORTEST_SCALE
    while (sizes >= LEAST_TURNS * scale).any():
        # Each text is followed by a mark of its own.
        chosen = np.flatnonzero(np.repeat(sizes >= LEAST_TURNS * scale, sizes + 1))
        x = runs.x[chosen]
        at, period = seeds(x, scale)
        # Both windows in one run of a smaller period can't lie in another run.
        new = runs.reach[chosen[at]] < chosen[at] + period + scale
        at, period = at[new], period[new]
        sample = at[:, None] + np.linspace(0, scale - 1, SAMPLE).astype(np.int64)
        same = (x[sample] == x[sample + period[:, None]]).all(axis=1)
        at, period = at[same], period[same]
        order = np.lexsort((at, period))
        done = (0, 0)
        for a, p in zip(at[order].tolist(), period[order].tolist()):
            if p == done[0] and a < done[1]:
                continue
            end = same_from(x, a, p)
            done = (p, end)
            if end > a:
                start = same_before(x, a, p)
                first = int(chosen[start])
                runs.add(first, first + end - start + p, p)
        scale *= 2


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words: start, length and period, by start and then period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    x = np.empty(sizes.sum() + len(texts), np.int64)
    is_word = np.ones(len(x), bool)
    is_word[ends] = False
    x[is_word] = numbered(texts, sizes)
    x[ends] = -np.arange(1, len(texts) + 1)

    runs = Runs(x)
    find_short_periods(runs, sizes.max(initial=0))
    find_long_periods(runs, sizes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in sorted(set(runs.found), key=lambda r: (r[0], r[2])):
        k = int(np.searchsorted(ends, start))
        found[k].append((start - int(ends[k] - sizes[k]), length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run repeats: only its first period stays."""
    stays = np.ones(len(words), bool)
    for start, length, period in runs:
        stays[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(stays)] if runs else words


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        words = [(text or "").encode().split() for text in texts]
        runs = runs_of_texts(words)
        left = [None if t is None else b" ".join(collapse(w, r)).decode() for t, w, r in zip(texts, words, runs)]
        named = [[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(w) for w in words], pa.int64()), pa.array(named, pa.list_(RUN)), pa.array(left, pa.string())],
            ["doc_id", "n_words", "runs", "text"],
        )


def without_periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of each text, and the ``text`` with one period of each left."""
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    )
