"""Collocations against a count of every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import phrases
from ledgerlake.session import stage

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(rows, least, top, longest=5):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                found.update(tuple(words[at:at + k]) for at in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            inside = lambda q: any(q[at:at + len(p)] == p for at in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and b >= a and inside(q) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(2)
    words = "New York is a city of Éclair shops and the the town".split()
    rows = []
    for k in range(120):
        text = " ".join(pick.choice(words) for _ in range(pick.randrange(40)))
        text += pick.choice([". ", "\t", "\n", " ! "]) + pick.choice(["New York City", "the end of the day", "a, b"])
        rows.append((k, pick.choice(["en", "de", None]), text, "x"))
    rows += [(200, "en", None, "x"), (201, "en", "", "x"), (202, "fr", "...", "x"), (3, "en", rows[3][2], "x"), (None, "", "one two " * 30, "x")]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string, phrase string")


@pytest.mark.parametrize("least, top, block", [(8, 2000, 1_000_000), (3, 7, 40)])
def test_collocations(docs, least, top, block):
    found = sorted(map(tuple, phrases.collocations(docs, least, top=top, block_phrases=block).collect()))
    assert found and found == by_hand([(r["lang"], r["text"]) for r in docs.collect()], least, top)


def test_nothing_frequent(docs):
    assert phrases.collocations(docs, 10_000).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_trie_counts_every_phrase():
    pick = np.random.default_rng(3)
    for size in (1, 2, 4):
        codes = pick.integers(0, 9, 3000) * 1_000_003
        wanted = np.unique(pick.integers(1, 12, (400, size)) * 1_000_003, axis=0)
        trie = phrases.DoubleArrayTrie(wanted)
        found = Counter(tuple(codes[at:at + size].tolist()) for at in range(len(codes) - size + 1))
        assert trie.count(codes).tolist() == [found[tuple(p)] for p in trie.phrases.tolist()]


def test_phrases_are_listed_once_and_told_apart_by_their_words():
    codes = np.array([5, 6, 7, 5, 6, 8, 5, 6])
    seen = phrases.SeenPhrases(2)
    listed = lambda at, hashes: seen.new(codes, np.array(at), np.array(hashes, np.uint64))[0].tolist()
    assert listed([0, 3], [9, 9]) == [[5, 6]]
    # The same hash for other words, as if two phrases had met in one.
    assert listed([0, 1, 6], [9, 9, 9]) == [[6, 7]]
    assert listed([3, 4], [9, 2]) == [[6, 8]]
    assert listed([0, 4], [9, 2]) == []


def test_each_phrase_is_listed_by_one_part(spark):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(12)]
    rows = [("en", " ".join(pick.choice(words) for _ in range(400))) for _ in range(64)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "lang string, text string")
    texts = stage(phrases.numbered_texts(docs, 0))
    single = texts.select(F.inline("words")).select("code").distinct()
    frequent = phrases.Marks(single.select(phrases._slot("code")))
    busy = phrases.busy_phrases(texts, 2, frequent, 20)
    listed = []
    for part in range(8):
        batches = texts.filter(F.col("part") == part).select("part", "codes").toArrow().to_batches()
        listed.append(sum(map(len, phrases.own_phrases(batches, 2, frequent, *phrases.marks_of_busy(busy)))))
    # Every part holds every pair of words.
    assert sum(listed) == busy.count() == 144
    assert max(listed) < 72


@pytest.mark.parametrize("together", [True, False])
def test_phrases_that_share_a_hash_are_noticed(spark, together):
    a, b, c = 11 << 50, 5 << 40, 12 << 50
    mixed = lambda x: (x ^ x >> 29) * int(phrases._ODD)
    d = (b + mixed(a) - mixed(c)) % (1 << 64)
    while d >> 63 or not d:
        c += 1 << 45
        d = (b + mixed(a) - mixed(c)) % (1 << 64)
    pairs = np.array([[a, b], [c, d]])
    assert len({int(phrases.phrase_hashes(pair, 2)[0]) for pair in pairs}) == 1
    chunks = [np.tile(np.append(pair, 0), 6).tobytes() for pair in pairs]
    rows = [(0, chunks[0] + chunks[1])] if together else [(0, chunks[0]), (1, chunks[1])]
    single = spark.createDataFrame([(x,) for x in (a, b, c, d)], "code long")
    found = lambda rows: phrases.longer_phrases(spark.createDataFrame(rows, "part int, codes binary"), single, 5, 5, 1000)
    assert found(rows) is None
    assert [tuple(r) for r in found([(0, chunks[0])])[0].collect()] == [([a, b], 6)]
