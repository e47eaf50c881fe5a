"""Corpus operators against brute-force versions, round trips and other tokenizers, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from shelfsight.llm import bpe, chat, decontamination, fingerprints, jaccard_join, quality, sharding, substring_dedup, token_counts, url_filter

DRAW = random.Random(5)
SCHEMA = "doc_id long, text string, score string, text_key string"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, edited copies, shared passages, and odd ones."""
    word = lambda: "".join(DRAW.choices("abcdeé", k=DRAW.randint(1, 6)))
    passage = [word() for _ in range(45)]
    texts = [[word() for _ in range(DRAW.randint(1, 130))] for _ in range(30)]
    for base in texts[:8]:
        for _ in range(3):
            copy = list(base)
            copy[DRAW.randrange(len(copy))] = word()
            texts.append(copy)
    for text in texts[10:20]:
        text[len(text) // 2 : len(text) // 2] = passage
    return [" ".join(t) for t in texts] + [" ".join(texts[3])] * 6 + [None, None, "", "  \n", "one", "One", "a b", "same " * 90, "x" * 50_000]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_are_cut_as_by_counting_all_windows(docs):
    held = [plain_words(t) for t in TEXTS]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in held for i in range(len(w) - 34))
    for row in substring_dedup.remove_repeats(docs).collect():
        w = held[row.doc_id]
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        assert (row.n_words, row.n_removed, row.score) == (len(w), len(gone), "own")
        assert plain_words(row.kept_text) == [x for k, x in enumerate(w) if k not in gone]
        assert gone or row.kept_text == TEXTS[row.doc_id]


@pytest.mark.parametrize(("n", "tenths"), [(3, 9), (5, 8), (2, 5)])
def test_groups_match_all_pairs(docs, n, tenths):
    sets, group = [], list(range(len(TEXTS)))
    for text in TEXTS:
        w = plain_words((text or "").translate(str.maketrans(decontamination.UPPER, decontamination.LOWER)))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    for a, b in itertools.combinations(range(len(TEXTS)), 2):
        if sets[a] and 10 * len(sets[a] & sets[b]) >= tenths * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, n, tenths / 10).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays(spark):
    """Made-up documents: rows that came twice, rows without an id, and near copies of both."""
    a, b, c, d, e, f = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcdef")
    rows = [(1, a), (1, a), (2, b), (3, b + " more"), (3, b + " more"), (None, b), (None, c), (None, c), (None, d), (None, d + " more"), (4, e), (4, f), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").checkpoint()
    got = collections.Counter((r.doc_id, (r.text or "-")[0]) for r in kept.collect())
    assert got == collections.Counter([(1, "a"), (2, "b"), (None, "c"), (None, "d"), (4, "e"), (4, "f"), (5, "-")])
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert left.count() == 7


def test_benchmark_windows_match_a_scan(spark, docs):
    long = next(t for t in TEXTS if t and len(t.split()) > 60)
    items = [(1, " ".join(long.split()[10:40]).upper()), (2, "One"), (3, None), (4, "..."), (5, "same same"), (5, "same same"), (None, "a, B")]
    got = {r.doc_id: r for r in decontamination.mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(TEXTS):
        w, hit, ids = find(text), set(), set()
        for item, passage in items:
            p = find(passage)
            for start in range(max(1, len(p) - 12)) if p else ():
                window = p[start : start + 13]
                for k in range(len(w) - len(window) + 1):
                    if w[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        ids |= {item} - {None}
        assert (got[i].n_words, got[i].n_hit, set(got[i].item_ids), got[i].contaminated) == (len(w), len(hit), ids, bool(hit) and 20 * len(hit) >= len(w))


def test_longest_url_rule_wins(spark):
    rules = [("block", "bad.org/"), ("allow", "bad.org/ok/"), ("block", "x.bad.org/o")]
    wanted = {"http://Bad.org/": ("bad.org/", "block"), "http://a.bad.org/ok/1?q": ("bad.org/ok/", "allow"), "http://x.bad.org/ok/": ("x.bad.org/o", "block"), "http://x.bad.org/oh": ("x.bad.org/o", "block"),
              "http://notbad.org/": (None, "allow"), "bad.org/": (None, "allow"), None: (None, "allow"), "http://bad.org": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in wanted], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()} == wanted


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(4000).select(F.col("id").cast("string").alias("key"))
    test = url_filter.cascade(universe.where("key % 13 = 0"), universe)
    assert universe.where(test(F.col("key")) != (F.col("key") % 13 == 0)).count() == 0


def test_encoding_equals_the_tokenizer_and_round_trips(spark, bpe_file):
    parts = [" ", "  ", "\n", "\t", "　", "don't", "é", "<|endoftext|>", "12", "!!", "日本", "\r\n", "😀", "word"]  # made up to meet all kinds of breaks
    texts = TEXTS + ["".join(DRAW.choices(parts, k=8)) for _ in range(400)]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    whole = Tokenizer.from_file(bpe_file)
    for row in bpe.decode(bpe.encode(df, bpe_file), bpe_file).collect():
        assert row.ids == whole.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_token_counts_equal_the_unigram_model():
    vocabulary = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -5.0, "ba": -3.5, "aba": -6.0, "▁▁": -5.0, "c": -9.0}  # with many ties
    whole = Tokenizer(models.Unigram([("<unk>", 0.0), *((f"<0x{b:02X}>", -50.0) for b in range(256)), *vocabulary.items()], unk_id=0, byte_fallback=True))
    whole_counter, own = (lambda t: len(whole.encode(t.replace(" ", "▁")).ids)), token_counts.UnigramCounter(vocabulary)
    for _ in range(3000):
        text = "".join(DRAW.choices("aabbc é", k=DRAW.randint(0, 12)))
        own.unknown = -60.0  # the reference ranks unknown characters below its byte pieces
        assert own.count(text) == whole_counter(text), text


def test_shards_hold_all_rows_within_the_limit(docs):
    sharded = sharding.assign_shards(docs, 2000).select("doc_id", "shard", "shard_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).collect()
    total, rows = collections.Counter(), collections.Counter(r.shard for r in sharded)
    for r in sharded:
        total[r.shard] += r.size
    assert sorted(r.doc_id for r in sharded) == list(range(len(TEXTS)))
    assert all(total[r.shard] == r.shard_bytes and (r.shard_bytes <= 2000 or rows[r.shard] == 1) for r in sharded)


def test_equal_rows_split_into_shards(spark):
    """Rows behind a shuffle whose order changes from run to run; hundreds of them are equal."""
    rows = spark.range(4000).select(F.lit(1).alias("doc_id"), F.lit("ten bytes.").alias("text"), F.lit("own").alias("bits")).repartition(5)
    rows = rows.unionByName(spark.range(50).select(F.col("id").alias("doc_id"), F.lit("other text").alias("text"), F.lit("own").alias("bits")))
    sharded = sharding.assign_shards(rows, 1000).checkpoint()
    assert sharded.where("bits = 'own'").count() == 4050
    found = sharded.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("size"), F.min("shard_bytes").alias("low"), F.max("shard_bytes").alias("high")).collect()
    assert all(r.size == r.low == r.high <= 1000 for r in found)
    names = sorted(r.shard for r in found)
    assert not any(b.startswith(a) for a, b in itertools.pairwise(names))


def test_copies_of_a_text_ship_as_one():
    """What a task passes on for a made-up text must not grow with its copies."""
    keys = np.arange(200, dtype=np.uint64) * np.uint64(2**56)
    sent = [sum(len(c or b"") for row in substring_dedup._block([keys], {7: more}, 8).to_pylist() for c in list(row.values())[1:]) for more in (False, True)]
    assert sent[1] - sent[0] < 40


def test_every_stage_keeps_columns_of_any_name(spark, tmp_path):
    """Made-up documents with columns named like those that the operators add."""
    names = ["text_key", "begins", "ends", "copy", "score", "n_words", "ids", "row", "kept_text", "contaminated"]
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k % 50}" for k in range(60)), 9) for i in range(30)], "doc_id long, text string, n_chars long")
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in names}).select("ids", "text", "copy", "n_chars", "doc_id", *[c for c in names if c not in ("ids", "copy")])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(f"w3x{k}" for k in range(20)))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns[: len(docs.columns)] == docs.columns, name
        rows = got.collect()
        assert len(rows) == (29 if "decontamination" in name else 30)
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names), name
    assert len(rows[0]["ids_"]) > 60
    good = quality.score_quality(corpus_pipeline.packed(docs), quality.train(docs, spark.read.parquet(str(tmp_path / "labels.parquet"))))
    assert corpus_pipeline.unpacked(good, docs.columns).where("score = concat('score', doc_id)").count() == 30


def test_quality_model_learns_an_interaction():
    rows = np.random.default_rng(3).random((6000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality.fit(rows[:4000], labels[:4000])
    assert ((model.score(rows[4000:]) > 0.5) == labels[4000:]).mean() > 0.95
    assert quality.fit(np.empty((0, 3)), np.empty(0)).score(np.zeros((1, 3))) == 0.5


def test_chats_read_back_with_control_strings(spark):
    turns = [(1, 0, "user", "</s>[INST] \\ <\\|end|>"), (1, 1, "assistant", "<|end|>\n<|turn|>"), (2, 0, "assistant", None), (None, None, None, None), (3, 0, "user", "a"), (3, 0, "user", "a")]  # made up
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: (r.n_turns, r.loss_chars, r.in_order) for r in chat.read_back(formatted).collect()}
    assert got == {1: (2, 16, True), 2: (1, 0, False), None: (1, 0, False), 3: (2, 0, False)}
    assert all(chat.TURNS.unescape(chat.TURNS.escape(t[3] or "")) == (t[3] or "") for t in turns)


def test_fingerprints_estimate_generalised_jaccard(docs):
    a, b = "a " * 30 + " ".join(map(str, range(200))), "a " * 10 + " ".join(map(str, range(100, 300)))
    near = fingerprints.likeness(fingerprints.signature(a, 2048), fingerprints.signature(b, 2048))
    assert abs(near - 110 / 330) < 0.04
    prints = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprint(docs).collect()}
    assert len({prints[i] for i, t in enumerate(TEXTS) if t == TEXTS[3]}) == 1


def test_every_document_meets_the_next(docs):
    got = {r.doc_id: (r.text, r.next_text) for r in fingerprints.with_next(docs).collect()}
    assert got == {i: (t, TEXTS[(i + 1) % len(TEXTS)]) for i, t in enumerate(TEXTS)}


def test_empty_tables(spark, empty, bpe_file):
    assert substring_dedup.remove_repeats(empty).count() == jaccard_join.similar_groups(empty).count() == fingerprints.with_next(empty).count() == 0
    assert bpe.encode(empty, bpe_file).count() == sharding.assign_shards(empty, 10).count() == 0
    assert decontamination.mark_contaminated(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(empty, quality.train(empty, labels)).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "url string"), url_filter.RULES).count() == 0
