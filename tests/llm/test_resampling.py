"""Importance resampling against a plain version, on small rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from reelframe.llm import resampling

WORDS = "the of café Ünder 12 it's rare x1 日本 and".split()
ODD = [None, "", "...", "One", "a\x00b\x7fc", "É É\n\nÉ", "x " * 30_000]


def prose(seed):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, rng.integers(5, 60)))


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_draw_equals_a_plain_version(spark):
    texts = ODD + [prose(i) for i in range(150)] + [prose(7)] * 3
    target = ["the café", "rare rare 12", None]
    corpus, aim = (Counter(crc32(w.encode()) % 10000 for t in ts for w in words(t)) for ts in (texts, target))
    all_s, all_t = sum(corpus.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (all_s + 10000) / ((corpus[b] + 1) * (all_t + 10000))))
    wanted = {}
    for i, text in enumerate(texts):
        found = words(text)
        weight = sum(gain(crc32(w.encode()) % 10000) for w in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        wanted[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    open_ = sorted((-score, i) for i, (n, _, score, _) in wanted.items() if n >= 20)
    for rank, (_, i) in enumerate(open_[: len(open_) // 10], 1):
        wanted[i][3] = rank
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n int, rank string")
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs.repartition(5), benchmark).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == wanted and len(got) == len(texts)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_runs_of_words_stay_within_their_text(longest):
    texts = ["a b c d", None, "e", "b c", "", "c d a"]
    n_words, owner, bucket = resampling.features([t and t.encode() for t in texts], longest)
    wanted = Counter()
    for i, text in enumerate(texts):
        found = words(text)
        assert n_words[i] == len(found)
        for n in range(1, longest + 1):
            wanted.update((i, crc32(" ".join(found[at : at + n]).encode()) % 10000) for at in range(len(found) - n + 1))
    assert Counter(zip(owner.tolist(), bucket.tolist())) == wanted


def test_empty_tables_and_null_or_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "the " * 25), (1, "of " * 25), (1, "of " * 25)], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    assert sorted(r["rank"] for r in resampling.resample(docs, none, percent=100).collect()) == [1, 2, 3]
