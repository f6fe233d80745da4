"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are the words of a text, its neighbouring word pairs and the pairs that
skip one word, hashed into ``2 ** HASH_BITS`` coordinates and counted once per
text.  FTRL-proximal training keeps a learning rate per coordinate, and its L1
term leaves only the few weights that matter, so the model is small enough to
travel with every task.

Training reads a bounded sample of the labelled texts; scoring reads all of
every text.  A null text counts as empty, and an empty text gets the score of
the intercept alone.  Without any usable label every score is 0.5.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 20
WORD = re.compile(r"\w+")
# Odd 64-bit multipliers that spread and order the word hashes of a feature.
SPREAD, PAIR, SKIP = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
CACHED_WORDS = 100_000


class _WordHashes(dict):
    """Hashes of words seen lately, so that a frequent word is hashed once per process."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _WordHashes()


def feature_ids(text: str | None) -> np.ndarray:
    """Coordinates of a text's words, pairs and skipping pairs; repeats included."""
    found = WORD.findall((text or "").lower())
    one = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    every = np.concatenate([one, one[:-1] * PAIR + one[1:], one[:-2] * SKIP + one[2:]])
    return ((every * SPREAD) >> np.uint64(64 - HASH_BITS)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights of a trained model and its intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class Training:
    """``alpha`` scales the learning rates, ``l1`` sets how many weights stay zero,
    ``max_rows`` bounds (closely, by a hash of the key) how many labelled rows are read."""

    alpha: float = 3.0
    l1: float = 4.0
    passes: int = 5
    max_rows: int = 16_000


def ftrl(rows: list[np.ndarray], labels: np.ndarray, training: Training) -> ToxicityModel:
    """FTRL-proximal logistic regression over rows of distinct coordinates."""
    size = 1 << HASH_BITS
    # Per coordinate, the last one being the intercept, which has no L1 term.
    z, squares = np.zeros(size + 1), np.zeros(size + 1)
    l1 = np.full(size + 1, training.l1)
    l1[size] = 0.0

    def weights(at) -> np.ndarray:
        pull = z[at] - np.sign(z[at]) * l1[at]
        return np.where(np.abs(z[at]) <= l1[at], 0.0, -pull * training.alpha / (1.0 + np.sqrt(squares[at])))

    order = np.random.default_rng(1)
    for _ in range(training.passes):
        for k in order.permutation(len(rows)):
            at = np.append(rows[k], size)
            w = weights(at)
            slope = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            before = squares[at]
            squares[at] = before + slope * slope
            z[at] += slope - (np.sqrt(squares[at]) - np.sqrt(before)) / training.alpha * w
    final = weights(np.arange(size + 1))
    kept = np.flatnonzero(final[:size])
    return ToxicityModel(kept, final[kept], float(final[size]))


def learn(labelled: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Train on rows of ``key``, ``text`` and ``label`` (0 or 1; rows with a null label don't count).

    Tasks turn the sampled texts into coordinates; one task then trains on this bounded sample.
    """
    usable = labelled.filter(F.col("label").isin(0, 1)).select("key", "text", "label")
    total = usable.select("label").count()
    share = min(1.0, training.max_rows / max(total, 1))
    sample = usable.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def as_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "key": batch["key"].astype(str),
                "label": batch["label"].astype("int32"),
                "at": [np.unique(feature_ids(text)) for text in batch["text"]],
            })

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            rows = pd.concat(parts).sort_values(["key", "label"], kind="stable")
            model = ftrl(list(rows["at"]), rows["label"].to_numpy(float), training)
            yield pd.DataFrame({
                "coordinate": np.append(model.coordinates, -1),
                "weight": np.append(model.weights, model.intercept),
            })

    features = sample.mapInPandas(as_features, "key string, label int, at array<int>")
    fitted = features.repartition(1).mapInPandas(train, "coordinate long, weight double").toPandas()
    inner = fitted[fitted["coordinate"] >= 0]
    return ToxicityModel(
        inner["coordinate"].to_numpy(np.int64),
        inner["weight"].to_numpy(float),
        float(fitted.loc[fitted["coordinate"] < 0, "weight"].sum()),
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(1 << HASH_BITS)
        dense[model.coordinates] = model.weights
        matters = dense != 0

        def logit(words: str | None) -> float:
            at = feature_ids(words)
            return model.intercept + dense[np.unique(at[matters[at]])].sum()

        for batch in batches:
            logits = np.fromiter(map(logit, batch), float, len(batch))
            yield pd.Series(1.0 / (1.0 + np.exp(-np.clip(logits, -30, 30))))

    return score(text)
