"""Benchmark overlap against a search for every window, and short lines of stories; all texts are made up for the tests."""

import hashlib
import random
import re

from ledgerlake.llm import decontamination, html_text


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_overlap_equals_a_search_for_every_window(spark, scratch):
    pick = random.Random(6)
    text = lambda n: " ".join(pick.choice(["Ab", "b-c", "é", "d", "7"]) for _ in range(n))
    items = {f"i{k}": text(pick.choice([3, 9, 12, 14])) for k in range(25)} | {"none": "?!", "null": None}
    docs = {k: text(pick.choice([2, 60, 400])) for k in range(40)} | {50: None, 51: "", 52: "x " + items["i0"]}
    spark.createDataFrame([*items.items(), *list(items.items())[:3]], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in decontamination.benchmark_overlap(spark, scratch).collect()}
    assert found.keys() == docs.keys()
    for k, text in docs.items():
        ws, hit, ids = plain_words(text), set(), set()
        for item_id, item in items.items():
            iw = plain_words(item)
            size = min(10, len(iw))
            windows = {tuple(iw[i:i + size]) for i in range(len(iw) - size + 1)} if iw else set()
            for at in range(len(ws) - size + 1):
                if tuple(ws[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    ids.add(item_id)
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert (found[k].n_words, found[k].n_hit, found[k].n_items, found[k].items_sha256) == (len(ws), len(hit), len(ids), digest)


def test_short_lines_around_a_story_stay(spark):
    long, short = "A long paragraph of the story. " * 12, ["Short.", "Yes?", "No.", "He left.", "End."]
    blocks = short[:2] + [long.strip()] * 8 + short[2:] + [long.strip()] * 2 + ["Finis."]
    page = "<body><div class='nav'><a href=x>Home</a></div><div>" + "".join(f"<p>{b}</p>" for b in blocks) + "</div><div><a>Top</a></div></body>"
    pages = spark.createDataFrame([(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, None)], "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_text(pages).collect())
    story = "\n".join(blocks)
    assert found == [(1, story, len(story))] * 2 + [(2, "", 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0
