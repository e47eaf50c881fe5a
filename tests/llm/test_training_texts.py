"""Fill-in-the-middle texts, SimHash groups and hard negatives against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfsight.llm import fill_in_middle, hard_negatives, simhash

DRAW = random.Random(11)
WORDS = ["a", "Bé", "c<", "M>", "<P", "dd", "日本", "É", "x" * 40]


def made_up_text(n: int) -> str:
    return "".join(DRAW.choice([" ", "  ", "\n", "\t ", "　"]) + DRAW.choice(WORDS) for _ in range(n)) + DRAW.choice(["", " ", " \n"])


LONG = made_up_text(120_000)  # several frames
TEXTS = [made_up_text(DRAW.randint(0, 60)) for _ in range(150)] + [None, "", "  ", "one", " one ", "with <M> inside", LONG, LONG[:-3], "y" * 300_000 + " z"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_form(key: int, text: str) -> tuple:
    """(units, form, prefix, middle, output) by the rule, on the whole text."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    one, two, three, four = (int(sha(f"42:{key}")[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if four % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_cut_as_on_whole_texts(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    docs.withColumn("form", F.lit("own")).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fill_in_middle.training_texts(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        n, form, prefix, middle, output = plain_form(i, text or "")
        assert got[i] == (i, n, form, prefix, middle, sha(output), sha(text or "")), text
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_stored_frames_can_be_cut_anywhere():
    frames = fill_in_middle.to_frames(LONG)
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", LONG)
    assert len(frames.data) > 3 and frames.total() == (len(units), len(LONG))
    for at in [0, 1, *frames.units, len(units) - 1, 77_777]:
        before, after = ((b"".join(fill_in_middle.read(x.data)).decode(), x.total()) for x in fill_in_middle.cut(frames, at))
        wanted = "".join(units[:at]), "".join(units[at:])
        assert (before[0], after[0]) == wanted
        assert (before[1], after[1]) == ((at, len(wanted[0])), (len(units) - at, len(wanted[1])))


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], differing: int) -> list[int]:
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= differing:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_simhash_groups_match_all_pairs(spark):
    base = [[f"w{DRAW.randrange(400)}" for _ in range(300)] for _ in range(12)]
    near = [[*b[:k], "new", *b[k + 1 :]] for b in base for k in DRAW.sample(range(300), 6)]
    texts = [" ".join(w) for w in base + near] + [None, "", " ", "Ab c", "aB  c", "one"] + [" ".join(base[0]).upper()] * 5
    docs = spark.createDataFrame([(i + 10, t, "own") for i, t in enumerate(texts)] + [(None, texts[0], ""), (None, "alone here", "")], "doc_id long, text string, simhash string").repartition(4)
    prints = list(map(plain_simhash, texts))
    rows = simhash.similar_groups(docs).collect()
    named = {r.doc_id: (r.simhash % 2**64, r.component_id) for r in rows if r.doc_id is not None}
    assert named == {i + 10: (p, g + 10) for i, (p, g) in enumerate(zip(prints, groups_of(prints, 4), strict=True))}
    assert sorted(str(r.component_id) for r in rows if r.doc_id is None) == ["10", "None"]
    assert len({g for _, g in named.values()}) < len(texts) - 40


@pytest.mark.parametrize(("differing", "part"), [(4, 500_000), (2, 500_000), (4, 40)])
def test_links_connect_all_near_prints(spark, monkeypatch, differing, part):
    monkeypatch.setattr(simhash, "PART", part)  # a small one cuts buckets into parts
    prints = [DRAW.getrandbits(64) for _ in range(60)]
    for base in prints[:25]:
        for _ in range(12):
            prints.append(base ^ sum(1 << b for b in DRAW.sample(range(64), DRAW.randint(1, 6))))
    prints = sorted(set(prints))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "simhash long"), differing).collect()
    group = {p: p for p in signed}
    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 64
        low, high = sorted((group[a], group[b]))
        group = {p: low if g == high else g for p, g in group.items()}
    same = groups_of(prints, differing)
    assert len(set(group.values())) == len(set(same)) == len({(group[p], g) for p, g in zip(signed, same, strict=True)})


def best_rows(rows: list[tuple], anchor: tuple, same: bool, low: float, high: float, k: int) -> list[tuple]:
    found = [(-int(np.dot(anchor[2], v)), i) for i, label, v in rows if i != anchor[0] and (label == anchor[1]) == same]
    return [(i, -s) for s, i in sorted(found) if low <= -s <= high][:k]


@pytest.mark.parametrize("small", [2_000, 60])
def test_negatives_match_a_full_scan(spark, monkeypatch, small):
    monkeypatch.setattr(hard_negatives, "SMALL", small)  # one tree, or several in two waves
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)  # several blocks of anchors
    rows = [(i, DRAW.randrange(3), [DRAW.randint(-4, 9) for _ in range(6)]) for i in range(700)]
    rows += [(i, 1, rows[5][2]) for i in range(700, 800)] + [(800, 7, [1] * 6), (801, 8, [-1] * 6), (802, 8, [9] * 6)]  # ties, a label of one row, a negative positive
    odd = [(900, None, [1] * 6), (901, 1, None), (902, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6), rows[3], rows[3]]
    table = spark.createDataFrame(rows + odd, "id long, label long, vector array<long>").repartition(3)
    anchors = table.where("id % 10 = 0 or id > 799")
    got = hard_negatives.hard_negatives(table, anchors).collect()
    wanted = []
    for anchor in rows:
        if anchor[0] % 10 == 0 or anchor[0] > 799:
            for positive, score in best_rows(rows, anchor, True, -math.inf, math.inf, 5):
                found = best_rows(rows, anchor, False, 0.3 * score, 0.9 * score, 10)
                wanted += [(anchor[0], positive, rank, i, score, s) for rank, (i, s) in enumerate(found, 1)]
    assert len(wanted) > 2000 and sorted(map(tuple, got)) == sorted(wanted)


def test_a_deep_tree_finds_what_a_scan_finds(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    draw = np.random.default_rng(4)
    vectors, labels, ids = draw.integers(-20, 20, (900, 3)), draw.integers(0, 4, 900), draw.permutation(900)
    tree = hard_negatives.Tree(ids, labels, vectors)
    least, most = (np.tile(x, (30, 1)) for x in ([-900, 100, 5, 1], [900, 250, 5, 0]))
    for same in (True, False):
        who, place, score, other = tree.search(vectors[:30], ids[:30], labels[:30], same, least, most, 6)
        rows = list(zip(ids.tolist(), labels.tolist(), vectors, strict=True))
        wanted = [(a, w, s, i) for a in range(30) for w in range(4) for i, s in best_rows(rows, rows[a], same, least[a, w], most[a, w], 6)]
        assert list(zip(who, place, score, other, strict=True)) == wanted


def test_scores_stay_exact_for_large_numbers():
    big = 3_000_000_001
    tree = hard_negatives.Tree(np.arange(3), np.zeros(3, np.int64), np.array([[big, 1], [big, 2], [big, 3]]))
    found = tree.search(np.array([[big, 1]]), np.array([9]), np.array([0]), True, np.array([[hard_negatives.ANY.min]]), np.array([[hard_negatives.ANY.max]]), 3)
    assert found[3].tolist() == [2, 1, 0] and found[2].tolist() == [big * big + k for k in (3, 2, 1)]


def test_empty_tables_have_no_groups_and_no_negatives(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    rows = spark.createDataFrame([], "id long, label long, vector array<long>")
    assert fill_in_middle.rearrange(fill_in_middle.store_frames(docs)).count() == simhash.similar_groups(docs).count() == hard_negatives.hard_negatives(rows, rows).count() == 0
