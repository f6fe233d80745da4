"""Toxicity, near copies, mixing, benchmark leaks, repeated passages and token files against plain versions."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
from pyarrow import fs
from pyspark.sql import functions as F

from farebox.llm import decontamination, mixing, near_copies, repeated_passages, token_codes, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta", "vi") for b in ("ba", "de", "fi", "go", "hu", "la", "mo", "ny")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    # The two insults are invented words.
    rows = [(i, prose(rng, 60) + (" you grumblat snorfic" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(1500)] + [(9000, None, 0), (9001, "x", None)]
    table = spark.createDataFrame(rows, "key long, text string, label int")
    model = toxicity.learn(table.filter("key < 1000 or key >= 9000"))
    scores = table.filter("key >= 1000").select("label", "text", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.label == 1) for r in scores if r.text != "x")
    assert 0 < len(model.weights) < 2000
    untrained = toxicity.learn(table.filter("false"))
    assert table.limit(1).select(toxicity.toxicity(F.col("text"), untrained)).first()[0] == 0.5


def groups_by_hand(prints):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= near_copies.MAX_BITS and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(i for i, h in enumerate(group) if h == g) for g in set(group)}
    return [least[g] for g in group]


def test_near_prints_always_share_a_key():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**64, 20_000, dtype=np.uint64)
    b = a.copy()
    for _ in range(near_copies.MAX_BITS):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    found = []
    for prints in (a, b):
        keys = {}
        for key, owner in zip(*near_copies.search_keys(prints)):
            keys.setdefault(int(owner), set()).add(int(key))
        found.append(keys)
    assert all(found[0][int(x)] & found[1][int(y)] for x, y in zip(a, b))


def test_groups_of_near_copies(spark, texts):
    rng = random.Random(4)
    rows = [prose(rng, 300) for _ in range(30)] + [None, "", "one", "ONE", "one two"]
    for i in range(60):
        parts = rows[i % 8].split()
        parts[rng.randrange(len(parts))] = "changed"
        rows.append(" ".join(parts))
    found = {r.doc_id: r for r in near_copies.near_copy_groups(texts(rows)).collect()}
    prints = [near_copies.simhash(t, 3) & (2**64 - 1) for t in rows]
    assert [found[i].component_id for i in range(len(rows))] == groups_by_hand(prints)
    assert len(set(groups_by_hand(prints))) < 60


def test_large_key_is_searched_without_all_pairs():
    rng = np.random.default_rng(5)
    centre = np.uint64(0x0123456789ABCDEF)
    members = np.unique(np.array([centre ^ np.uint64(sum(1 << int(b) for b in rng.choice(32, rng.integers(0, 5), replace=False))) for _ in range(400)]))
    a, b = near_copies._links(np.zeros(len(members), np.int64), members)
    assert len(a) < len(members)
    assert (np.bitwise_count(a ^ b) <= near_copies.MAX_BITS).all()
    rest = [int(m) for m in members]
    by_hand = Counter(groups_by_hand(rest))
    assert len(a) == len(members) - len(by_hand)


def targets_by_hand(sizes, weights, share, epochs):
    left, targets = set(sizes), {}
    total = share * sum(sizes.values())
    while True:
        rest = total - sum(epochs * sizes[s] for s in sizes if s not in left)
        targets = {s: rest * weights[s] / sum(weights[t] for t in left) if s in left else epochs * sizes[s] for s in sizes}
        above = {s for s in left if targets[s] > epochs * sizes[s]}
        if not above:
            return targets
        left -= above


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    names = ["a", "b", "é", None, "d"]
    rows = [(i, rng.choice(names), rng.choice([0, 1, 5, 40, 900])) for i in range(3000)] + [(5000 + i, "b", 10) for i in range(6000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), (3.0, 1.0, 2.0), 1.5, 2.0).collect()
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = targets_by_hand(sizes, {s: (3.0, 1.0, 2.0)[i % 3] for i, s in enumerate(order)}, 1.5, 2.0)
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert len(mixed) == len(rows) and all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, size long"), (1.0,), 1.5, 2.0).count() == 0


def leaks_by_hand(text, item):
    hashes = lambda t: [tuple(w[i : i + 5]) for w in [(t or "").lower().replace(",", "").replace(".", "").split()] for i in range(len(w) - 4)]
    known, places = hashes(item), hashes(text)
    best = 0.0
    for start in range(max(1, len(places) - len(known) + 1)):
        shared = sum((Counter(places[start : start + len(known)]) & Counter(known)).values())
        best = max(best, shared / (2 * len(known) - shared))
    return best >= 0.8


def test_benchmark_leaks_against_all_windows(spark, texts):
    rng = random.Random(7)
    items = [prose(rng, rng.randrange(15, 60)) for _ in range(12)] + ["too short", None]
    rows = [None, "", prose(rng, 80)]
    for item in items[:12]:
        for changes in (0, 1, 2, 4):
            parts = item.split()
            for _ in range(changes):
                at = rng.randrange(len(parts))
                parts[at : at + 1] = rng.choice([[], ["new"], [parts[at].upper() + ",", "more"]])
            rows.append(f"{prose(rng, 40)}\n{' '.join(parts)}. {prose(rng, 30)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(texts(rows), benchmark).collect()}
    want = {(d, i) for d, text in enumerate(rows) for i, item in enumerate(items[:12]) if leaks_by_hand(text, item)}
    assert found == want and len(want) > 15


def test_index_selects_few_pairs_and_finds_all_near_ones(spark):
    rng = random.Random(11)
    flip = lambda print_, bits: print_ ^ sum(1 << b for b in rng.sample(range(64), bits))
    signed = lambda print_: print_ - (1 << 64) if print_ >> 63 else print_
    items = [rng.getrandbits(64) for _ in range(150)]
    near = [(flip(rng.choice(items), i % (decontamination.RADIUS + 1))) for i in range(600)]
    far = [rng.getrandbits(64) for _ in range(2000)]
    found = decontamination.candidates(
        spark.createDataFrame([(7, signed(p)) for p in near + far] + [(8, signed(items[0]))], "length int, print long"),
        spark.createDataFrame([(7, signed(p)) for p in items], "length int, item_print long"),
    ).collect()
    pairs = Counter((r["print"], r["item_print"]) for r in found)
    assert {r["length"] for r in found} == {7}
    assert all((signed(p), signed(i)) in pairs for p in near for i in items if (p ^ i).bit_count() <= decontamination.RADIUS)
    assert sum((signed(p), signed(i)) in pairs for p in far for i in items) < 0.02 * len(far) * len(items)
    repeats = Counter(near + far)
    assert all(times == repeats[p % (1 << 64)] for (p, _), times in pairs.items())


def test_repeated_passages_keep_their_first_place(texts):
    rng = random.Random(8)
    passage = [prose(rng, 12) for _ in range(12)]
    long = prose(rng, 60)
    own = lambda: [prose(rng, 9) for _ in range(6)]
    rows = ["\n".join([*own(), *passage, *own()]) for _ in range(5)] + [None, "", "\n".join([*own(), long, *own()]), long + "\n" + "last", "a\nb", "c\nb"]
    found = {r.doc_id: r for r in repeated_passages.without_repeats(texts(rows)).collect()}
    assert found[0].text == rows[0]
    for i in range(1, 5):
        kept = found[i].text.split("\n")
        # Lines at the rim of a passage may stay, as their chunk also holds other lines.
        assert len(set(kept) & set(passage)) <= 5 and set(rows[i].split("\n")) - set(passage) <= set(kept)
        assert found[i].n_removed_lines == 24 - len(kept)
    assert found[5].text is None and found[6].text == "" and found[8].text == "last"
    assert all(found[i].text == rows[i] for i in (7, 9, 10))


def test_short_passages_with_enough_words_leave_whole(texts):
    rng = random.Random(9)
    passages = [[prose(rng, size) for size in sizes] for sizes in ([30, 30], [27, 4, 27], [60, 5], [5, 60], [20] * 4, [27] * 5, [27] * 6)]
    own = lambda: [prose(rng, 9) for _ in range(3)]
    for gap in ("\n", "\n\n"):
        around = [(own(), own()) for _ in range(3 * len(passages))]
        rows = [gap.join([*a, *passages[i % len(passages)], *b]) for i, (a, b) in enumerate(around)]
        found = {r.doc_id: r for r in repeated_passages.without_repeats(texts(rows)).collect()}
        for i, (a, b) in enumerate(around):
            assert found[i].text == (rows[i] if i < len(passages) else gap.join([*a, *b]))
            assert found[i].n_removed_lines == (0 if i < len(passages) else len(passages[i % len(passages)]) * len(gap))


def test_overlapping_runs_are_no_copies(texts):
    line = prose(random.Random(10), 10)
    found = {r.doc_id: r.text for r in repeated_passages.without_repeats(texts(["\n".join([line] * 7)])).collect()}
    assert found[0].count(line) >= 5


def test_passages_leave_documents_with_missing_or_repeated_ids(spark):
    rng = random.Random(11)
    passage = "\n".join(prose(rng, 30) for _ in range(3))
    own = [prose(rng, 9) for _ in range(6)]
    rows = [(i, f"{o}\n{passage}") for i, o in zip((None, None, 1, 1, 2), own)] + [(1, f"{own[5]}\n" + "\n".join(prose(rng, 30) for _ in range(3)))]
    found = [r.text for r in repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(t.split("\n")[0] for t in found) == sorted(own)
    assert sum(passage in t for t in found) == 1 and sum(t in own for t in found) == 4
    assert rows[5][1] in found


def test_passages_with_equal_hashes_but_other_words_stay(spark):
    rng = random.Random(12)
    first, other = ("\n".join(prose(rng, 30) for _ in range(3)) for _ in range(2))
    texts = spark.createDataFrame([(1, first, 1), (2, other, 2), (3, first, 3)], "doc_id long, text string, row long")
    runs = spark.createDataFrame([(i, i, 0, 2, 77) for i in (1, 2, 3)], "doc_id long, row long, first_line int, last_line int, hash long")
    got = repeated_passages.without_copies(texts, repeated_passages.repeated_runs(runs)).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got} == {1: (first, 0), 2: (other, 0), 3: ("", 3)}


def test_many_lines_take_little_time(texts):
    lines = [f"line {i} of a long table" for i in range(100_000)]
    start = time.monotonic()
    found = {r.doc_id: r for r in repeated_passages.without_repeats(texts(["\n".join(lines), "\n".join(["new", *lines])])).collect()}
    assert found[0].n_removed_lines == 0 and (found[1].text, found[1].n_removed_lines) == ("new", 100_000)
    assert time.monotonic() - start < 60


def test_codes_give_any_token(tmp_path):
    rng = np.random.default_rng(9)
    ids = (rng.integers(0, 2**32, 5000) >> rng.integers(0, 32, 5000)).astype("<u4")
    ends = [0, 700, 700, 4999, 5000]
    system = fs.LocalFileSystem()
    token_codes.write_codes(system, f"{tmp_path}/t.dac", [None, 3, 4, 5, 2**40], ends, ids)
    file = token_codes.TokenFile(system, f"{tmp_path}/t.dac")
    assert len(file.levels) == 4
    assert [file.token(i) for i in range(0, 5000, 7)] == ids[::7].tolist()
    read = list(file.documents())
    assert [(d, s) for d, s, _ in read] == [(None, 0), (3, 0), (4, 700), (5, 700), (2**40, 4999)]
    assert np.array_equal(np.concatenate([t for _, _, t in read]), ids)


def test_token_files_hold_what_the_encoder_gives(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = ["It's the END... of 3.14% café! é. ×. x…. İI", None, "", "a<|endoftext|>B C.", "'tis    b\x0bc 'S don't.'s", "word " * 3000, "ΣΣ. 中文,ß", "a \x01 b\x01,c 1,2 (3)"]
    manifest = token_codes.write_token_files(texts(rows), str(tmp_path / "tokens"), vocabulary, 2)
    found = token_codes.read_documents(manifest, lambda ids: (zlib.crc32(ids.tobytes()),), "crc long").orderBy("doc_id").collect()
    encoder, start = Tokenizer.from_file(vocabulary), 0
    for row, text in zip(found, rows, strict=True):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.crc) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
