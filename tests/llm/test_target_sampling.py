"""Weights and draws against sums over plain dictionaries, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from playmart.llm import target_sampling

RNG = random.Random(3)
BUCKETS = 97


def buckets_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(zlib.crc32(word.encode()) % BUCKETS for word in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))


def test_planes_add_up_to_the_products():
    gains = np.array([0, 5, -7, 1023, -1024, 1, -1, 64] * 20)
    counts = np.array([[RNG.choice([0, 0, 1, 2, 9, 4097]) for _ in gains] for _ in range(7)])
    assert (target_sampling.weigh(counts, target_sampling.gain_planes(gains)) == counts @ gains).all()
    zeros = np.zeros(160, np.int64)
    assert (target_sampling.weigh(counts, target_sampling.gain_planes(zeros)) == 0).all()


def test_long_texts_are_counted_in_parts():
    text = " ".join(str(RNG.randint(0, 999)) for _ in range(500)) + " " * 90 + "end"
    known = target_sampling._Buckets(BUCKETS)
    counts = target_sampling._word_counts(text, known, part_bytes=50)
    assert {n: count for n, count in enumerate(counts.tolist()) if count} == buckets_of(text)


def test_draws_equal_brute_force(spark):
    words = ["alpha", "BETA", "gamma", "déjà", "x1", "ÉTÉ", "omega", "日本", "it's", "z\x00y"]
    texts = [None, "", "...", "one", "alpha " * 3000, *(" ".join(RNG.choices(words, k=RNG.randint(1, 60))) for _ in range(80))]
    rows = [(n, text, 0) for n, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, score int").repartition(4)
    target = spark.createDataFrame([("alpha beta alpha déjà",), (None,)], "text string")
    found = {r.doc_id: r for r in target_sampling.draw_like_target(
        documents, target, percent=25, min_words=5, buckets=BUCKETS, seed=8).collect()}
    own = [buckets_of(text) for text in texts]
    corpus, wanted = sum(own, Counter()), buckets_of("alpha beta alpha déjà")
    s, t = corpus.total() + BUCKETS, wanted.total() + BUCKETS
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(BUCKETS)]
    scores = []
    for n, counts in enumerate(own):
        weight = sum(gains[b] * times for b, times in counts.items())
        draw = int(hashlib.sha256(f"8:{n}".encode()).hexdigest()[:8], 16)
        scores.append(weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))))
        assert (found[n].n_features, found[n].weight, found[n].score) == (counts.total(), weight, scores[n])
    eligible = sorted((n for n, counts in enumerate(own) if counts.total() >= 5), key=lambda n: (-scores[n], n))
    drawn = eligible[:25 * len(eligible) // 100]
    assert {n: r["rank"] for n, r in found.items() if r["rank"]} == {n: at for at, n in enumerate(drawn, 1)}


@pytest.mark.parametrize("ids", [[], [None, None, 1, 1]])
def test_rows_without_or_with_repeated_ids_stay(spark, ids):
    rows = spark.createDataFrame([(n, "some words " * 20) for n in ids], "doc_id bigint, text string")
    drawn = target_sampling.draw_like_target(rows, rows.limit(0), percent=50)
    assert [r["rank"] for r in drawn.collect() if r["rank"]] == list(range(1, len(ids) // 2 + 1))
    assert drawn.count() == len(ids)
