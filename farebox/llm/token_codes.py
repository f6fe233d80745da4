"""Token-id files with random access, by directly addressable codes.

An id is split into chunks of eight bits.  The lowest chunks of all ids lie side
by side in level 0; a continuation bitmap marks the ids that have more, whose
next chunks lie side by side in level 1, and so on.  A rank directory counts the
continuation bits before each 512-bit block, so the place of an id's next chunk
is one directory entry plus the set bits of part of a block.  Any token is read
from a few bytes, without decoding its neighbours.

File layout (little-endian): the magic bytes, then int64 counts of documents,
tokens and levels, then int64 lengths of the levels, then the document ids
(int64) with one byte each for "id is null", the ends of the documents (int64,
counted in tokens), and for each level its chunks, its bitmap and its directory.
The last level has neither bitmap nor directory.

Tasks write files of bounded size straight to the shared folder under names of
their own, and report them in a manifest that Spark commits.  Only files in the
manifest count, so a lost or repeated task leaves at most an unread file.

Null texts count as empty: they hold only the end id.  Null document ids come first.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import materialize

MAGIC = b"DACODES1"
RANKED_BITS = 512
TOKENS_PER_FILE = 1 << 24
TOKENS_PER_READ = 1 << 20
KEPT_WORDS = 1 << 20
# ASCII marks after a letter or digit.  The encoder never joins the two, so they count as words of their own.
MARKS = r"([a-z0-9À-ÖØ-öø-ÿ])([!#$%&()*+,./:;<=>?@|-]+)"
# Stands between words on their way through the encoder, which gives it an id that no other character has.
BETWEEN = "\x01"
WORDS_AT_ONCE = 10_000


class WordTokenizer:
    """Encodes texts by their words, with a vocabulary file that ignores case and never joins words.

    The words of a batch are numbered, so that each different one is looked up once.
    Words seen before keep their ids, so the encoder runs only on new ones.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(vocabulary)
        (self.between,) = self.encoder.encode(BETWEEN, add_special_tokens=False).ids
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, in one array, and where each text ends in it."""
        texts = texts.fill_null("")
        # Special tokens are known in lower case only, so a text that may spell one out stays as it is.
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), MARKS, r"\1 \2")
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, apart))
        stops = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        numbered = words.flatten().dictionary_encode()
        encoded = pa.concat_arrays([self.ids_of(numbered.dictionary), pa.array([[end_id]], self.ids.type)])
        places = np.insert(numbered.indices.to_numpy(zero_copy_only=False), stops, len(encoded) - 1)
        found = encoded.take(pa.array(places))
        return found.flatten().to_numpy(), found.offsets.to_numpy()[1:][stops + np.arange(len(stops))].astype(np.int64)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each of these different words."""
        places = pc.index_in(words, value_set=self.words)
        if len(self.words) + places.null_count > KEPT_WORDS:
            self.words, self.ids = self.words[:0], self.ids[:0]
            places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        places = places.fill_null(-1).to_numpy().copy()
        places[places < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, *self.encoded(new.to_pylist())])
        return self.ids.take(pa.array(places))

    def encoded(self, words: list[str]) -> Iterator[pa.Array]:
        """The ids of each word.  Many words go through the encoder as one text."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            text = f" {BETWEEN} ".join(some)
            if "<|" in text or text.count(BETWEEN) >= len(some):
                yield pa.array([found.ids for found in self.encoder.encode_batch_fast(some, add_special_tokens=False)], self.ids.type)
            else:
                (found,) = self.encoder.encode_batch_fast([text], add_special_tokens=False)
                ids = np.array(found.ids, np.uint32)
                between = ids == self.between
                ends = np.append(np.flatnonzero(between), len(ids)) - np.arange(len(some))
                yield pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids[~between])


@cache
def tokenizer_of(vocabulary: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find its words known."""
    return WordTokenizer(vocabulary)


def levels_of(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, continuation bitmap and rank directory of each level."""
    levels = []
    while True:
        more = ids > 0xFF
        chunks = (ids & 0xFF).astype(np.uint8)
        if not more.any():
            return [*levels, (chunks, np.empty(0, np.uint8), np.empty(0, np.int64))]
        bits = np.packbits(np.append(more, np.zeros(-len(more) % RANKED_BITS, bool)), bitorder="little")
        ones = np.bitwise_count(bits).reshape(-1, RANKED_BITS // 8).sum(axis=1, dtype=np.int64)
        levels.append((chunks, bits, np.append(0, np.cumsum(ones))))
        ids = ids[more] >> 8


def write_codes(system: fs.FileSystem, path: str, doc_ids: list[int | None], ends: list[int], ids: np.ndarray) -> None:
    levels = levels_of(ids)
    with system.open_output_stream(path) as out:
        out.write(MAGIC)
        out.write(np.array([len(doc_ids), len(ids), len(levels), *(len(level[0]) for level in levels)], "<i8").tobytes())
        out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
        out.write(np.array([d is None for d in doc_ids], np.uint8).tobytes())
        out.write(np.array(ends, "<i8").tobytes())
        for chunks, bits, ranks in levels:
            for part in (chunks, bits, ranks.astype("<i8")):
                out.write(part.tobytes())


class TokenFile:
    """Reads single tokens and runs of tokens of one file."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.file = system.open_input_file(path)
        if self.file.read_at(8, 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        documents, self.tokens, levels = self._numbers(8, 3)
        sizes = self._numbers(32, levels)
        at = 32 + 8 * levels
        nulls = np.frombuffer(self.file.read_at(documents, at + 8 * documents), np.uint8)
        self.doc_ids = [None if null else int(d) for d, null in zip(self._numbers(at, documents), nulls)]
        self.ends = self._numbers(at + 9 * documents, documents)
        at += 17 * documents
        self.levels = []
        for number, size in enumerate(sizes):
            blocks = -(-size // RANKED_BITS) if number < levels - 1 else 0
            self.levels.append((at, at + size, at + size + blocks * RANKED_BITS // 8))
            at += size + (blocks * (RANKED_BITS // 8) + 8 * (blocks + 1) if number < levels - 1 else 0)

    def _numbers(self, at: int, count: int) -> list[int]:
        return np.frombuffer(self.file.read_at(8 * count, at), "<i8").tolist()

    def _rank(self, level: int, index: int) -> int:
        """Continuation bits before ``index``."""
        _, bits, ranks = self.levels[level]
        block, rest = divmod(index, RANKED_BITS)
        part = np.frombuffer(self.file.read_at(-(-rest // 8), bits + block * RANKED_BITS // 8), np.uint8)
        return self._numbers(ranks + 8 * block, 1)[0] + int(np.unpackbits(part, bitorder="little")[:rest].sum())

    def token(self, index: int) -> int:
        """The token at ``index``, from its own chunks alone."""
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= self.file.read_at(1, chunks + index)[0] << 8 * level
            if level == len(self.levels) - 1 or not self.file.read_at(1, bits + index // 8)[0] >> index % 8 & 1:
                break
            index = self._rank(level, index)
        return value

    def run(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The tokens from ``start`` up to ``end``."""
        chunks, bits, _ = self.levels[level]
        found = np.frombuffer(self.file.read_at(end - start, chunks + start), np.uint8).astype("<u4")
        if level < len(self.levels) - 1 and end > start:
            packed = np.frombuffer(self.file.read_at(-(-end // 8) - start // 8, bits + start // 8), np.uint8)
            more = np.unpackbits(packed, bitorder="little")[start % 8 :][: end - start].astype(bool)
            first = self._rank(level, start)
            found[more] |= self.run(first, first + int(more.sum()), level + 1) << 8
        return found

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, start and tokens, read in runs of many documents."""
        starts = [0, *self.ends[:-1]]
        at = 0
        while at < len(self.ends):
            last = at
            while last + 1 < len(self.ends) and self.ends[last + 1] - starts[at] <= TOKENS_PER_READ:
                last += 1
            tokens = self.run(starts[at], self.ends[last])
            for k in range(at, last + 1):
                yield self.doc_ids[k], starts[k], tokens[starts[k] - starts[at] : self.ends[k] - starts[at]]
            at = last + 1


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Encode ``text`` in ascending ``doc_id`` order into files in ``folder``.

    Returns the manifest: ``path``, ``documents``, ``tokens`` and ``start``, the
    tokens in all files before.  ``folder`` is a URI or absolute path that all
    executors reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        tokenizer = tokenizer_of(vocabulary)
        part = TaskContext.get().partitionId()
        doc_ids, ends, ids, size, number = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:04d}-{uuid.uuid4().hex}.dac"
            write_codes(system, f"{root}/{name}", doc_ids, ends, np.concatenate(ids))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "name": name, "documents": len(ends), "tokens": size}], manifest)

        for batch in batches:
            if batch.num_rows:
                found, stops = tokenizer.encode(batch["text"], end_id)
                doc_ids += batch["place"].to_pylist()
                ends += (stops + size).tolist()
                ids.append(found)
                size += len(found)
            if size >= TOKENS_PER_FILE:
                yield close()
                doc_ids, ends, ids, size, number = [], [], [], 0, number + 1
        if ends:
            yield close()

    manifest = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])
    ordered = documents.select(F.col("doc_id").cast("long").alias("place"), "text").repartitionByRange("place").sortWithinPartitions("place")
    written = materialize(ordered.mapInArrow(write, "part int, number int, name string, documents long, tokens long"), "token-manifest")
    # One row per file of many million tokens, so one task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return written.select(
        F.concat(F.lit(f"{folder.rstrip('/')}/"), "name").alias("path"), "documents", "tokens",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"),
    )


def read_documents(manifest: DataFrame, summary, schema: str) -> DataFrame:
    """Read all token files of a manifest; ``summary(tokens)`` gives the values of ``schema`` for one document.

    Rows are ``doc_id``, ``start`` (over all files), ``n_tokens`` and those values.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["start"]):
                system, place = fs.FileSystem.from_uri(path)
                rows = [(d, before + s, len(t), *summary(t)) for d, s, t in TokenFile(system, place).documents()]
                yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "n_tokens", *(part.split()[0] for part in schema.split(","))]
    files = manifest.count()
    return manifest.select("path", "start").repartition(max(files, 1)).mapInPandas(read, f"doc_id long, start long, n_tokens long, {schema}")
