"""Secrets and quality rules against plain Python, on texts and keys made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter

from ledgerlake.llm import credentials, quality

PARTS = ["password = hunter2x", "api-key: 'abcdef12'", "APIKEY=\"zz.yy-xx/1\"", "token: abc", "AKIA" + "A1B2" * 4, "AKIAshort", "é😀 words", "0123456789abcdef" * 2,
         "secret=" + "a0" * 14, "plain text, more", "\n", "Passwd:AKIA" + "Z" * 18, "deadbeef"]


def plain_spans(text):
    """Kind and place of each strong secret: leftmost matches of the open pattern, those too short dropped afterwards."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets_equal_plain_search(spark, scratch):
    pick = random.Random(3)
    texts = {k: pick.choice(["", " ", "; "]).join(pick.choice(PARTS) for _ in range(pick.choice([1, 5, 40]))) for k in range(150)} | {900: None, 901: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in credentials.document_secrets(spark, scratch).collect()}
    assert found.keys() == texts.keys()
    for k, text in texts.items():
        spans = plain_spans(text or "")
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        assert found[k].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert (found[k].n_assign, found[k].n_access, found[k].n_hex) == tuple(Counter(s[1] for s in spans)[i] for i in range(3))
        assert set(filter(None, listed.split(","))) <= set(found[k].spans.split(","))


def test_masking_equals_plain_replacement(spark):
    pick = random.Random(4)
    texts = {k: " é😀".join(pick.choice(PARTS) for _ in range(pick.choice([1, 5, 300]))) for k in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in credentials.find_secrets(docs).collect()}
    for r in credentials.mask_secrets(docs).collect():
        text, at, expected = texts[r.doc_id], 0, ""
        for start, _, end in spans[r.doc_id]:
            if start >= at:
                expected += text[at:start] + credentials.MASK
            at = max(at, end)
        assert r.text == expected + text[at:]


def test_time_grows_with_the_number_of_secrets(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, " ".join(hashlib.md5(b"%d" % k).hexdigest() for k in range(n)))], "doc_id long, text string").cache()
        docs.count()
        start = time.time()
        assert credentials.mask_secrets(docs).first().text == " ".join([credentials.MASK] * n)
        return time.time() - start

    seconds(10)
    assert seconds(32_000) < 3 * seconds(16_000) + 2


def test_good_documents_are_rejected_within_the_limit(spark):
    pick = random.Random(5)
    # Good documents rarely have many symbols or exclamation marks; bad ones always do.
    rows = [(k, 50, 0, 20 if k % 5 == 0 or pick.random() < 0.002 else 0, 0, 0, 12 if k % 5 == 0 or pick.random() < 0.002 else 0) for k in range(8000)]
    measured = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_exclamations long")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(8000)], "doc_id long, quality int")
    cutoffs = quality.choose_cutoffs(measured, labels)
    assert {r.signal for r in cutoffs.collect()} == set(quality.SIGNALS)
    judged = quality.judge(measured, cutoffs)
    assert judged.filter("doc_id % 5 = 0 and kept").count() == 0
    assert judged.filter("doc_id % 5 > 0 and not kept").count() <= quality.FALSE_REJECTION_LIMIT * 6400
    # Too few labelled documents choose no cutoff.
    assert quality.choose_cutoffs(measured, labels.limit(200)).count() == 0
