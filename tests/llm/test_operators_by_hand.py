"""Corpus operators against plain-Python versions on small tables with odd rows. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerlake.llm import credentials, decontamination, html_text, language, near_duplicates, packing, quality
from ledgerlake.llm import repeated_text, toxicity, urls

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho sigma tau".split()


def made_text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = {k: made_text(k, 80) for k in range(12)}
    words = base[3].split()
    base[20] = base[3]
    base[21] = " ".join(words[:40] + ["changed"] + words[41:])
    base[22] = " ".join(words[:20]) + " " + made_text(77, 60)
    return base | {30: None, 31: "", 32: "one two", 33: "é" * 120, 34: "   \n\t", 35: made_text(5, 3000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "extra", k) for k, t in texts.items()] + [(None, "no id " + made_text(8, 30), "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words long")


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], docs.schema)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_matches_with_benchmark_items(spark, docs, texts, nothing):
    items = spark.createDataFrame([(1, " ".join(texts[5].split()[10:25]).upper()), (2, "one two"), (3, None)], "item_id long, text string")
    found = by_id(decontamination.find_matches(docs, items))
    assert [tuple(m) for m in found[5]["matches"]] == [("1", 0, 10, 15)] and found[5]["n_hit"] == 15
    assert found[32]["n_hit"] == 2 and found[30]["n_words"] == 0 and found[6]["n_hit"] == 0
    # Tiny blocks force one pass per item; the result is the same.
    assert by_id(decontamination.find_matches(docs, items, block_bytes=40)) == found
    kept = decontamination.remove_contaminated(docs, items)
    # Documents 5 and 32, and the long one, which begins with the words of 5.
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert decontamination.find_matches(nothing, items).count() == 0


def test_short_benchmark_items_drop_no_documents(spark, docs, texts, scratch):
    items = [(1, "one two"), (2, texts[5].split()[0]), (3, " ".join(texts[7].split()[10:25]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = {r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()}
    assert left == {*texts, None} - {7}


def test_near_duplicates_share_the_smallest_id(docs, nothing):
    found = by_id(near_duplicates.near_duplicates(docs))
    assert [found[k]["component_id"] for k in (3, 20, 21, 22, 30, 32)] == [3, 3, 3, 22, 30, 32]
    assert [found[k]["kept"] for k in (3, 20, 21, None)] == [True, False, False, True]
    assert found[31]["n_shingles"] == 0 and found[32]["n_shingles"] == 1
    left = near_duplicates.remove_duplicates(docs.union(docs.filter("doc_id = 5")))
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_of_one_text_link_only_when_similar(spark):
    pick, source = random.Random(2), made_text(50, 150).split()

    def changed(words, times):
        words = list(words)
        for _ in range(times):
            words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 9)}"
        return words

    # Some variants are close to the source, many are too far from it, and a few of those are close to each other.
    far = [changed(source, 5) for _ in range(60)]
    variants = [changed(source, 1) for _ in range(20)] + far + [changed(words, 1) for words in far[::6]]
    pick.shuffle(variants)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in variants]
    component = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(variants)], "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(docs))
    assert len(set(component)) > 20 and [found[k]["component_id"] for k in range(len(sets))] == component


def test_near_duplicates_are_found_at_lower_similarities(spark):
    # Each text has 96 shingles, of which its copy changes 10 (81 percent are common) or 22 (63 percent).
    def pair(k, changes):
        words = made_text(1000 + k, 100).split()
        return [(2 * k, " ".join(words)), (2 * k + 1, " ".join(f"new{k}" if i in changes else w for i, w in enumerate(words)))]

    close = spark.createDataFrame([r for k in range(200) for r in pair(k, (20, 60))], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, close, "").count() == 200
    far = spark.createDataFrame([r for k in range(200) for r in pair(k, (10, 30, 50, 70, 98))], "doc_id long, text string")
    assert near_duplicates.remove_duplicates(far, 62).count() == 200
    assert near_duplicates.remove_duplicates(far, 66).count() == 400
    assert near_duplicates.banding(85) == (20, 5) and near_duplicates.least_equal(85) == 66


def test_repeated_passages_are_removed_from_later_documents(docs, texts, nothing):
    found, seen = by_id(repeated_text.remove_repeats(docs)), set()
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = {j for i in range(len(data) - 49) if data[i:i + 50] in seen for j in range(i, i + 50)}
        seen |= {data[i:i + 50] for i in range(len(data) - 49)}
        assert found[k]["kept"] == bytes(b for i, b in enumerate(data) if i not in gone)
        assert found[k]["n_removed"] == len(gone)
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_one_passage_in_many_contexts_is_dealt_over_all_parts(spark):
    passage = made_text(90, 12)
    texts = [f"{made_text(2000 + k % 1400, 9)} {passage} {made_text(5000 + k, 9)}" for k in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, seen = by_id(repeated_text.remove_repeats(rows)), set()
    for k, data in enumerate(t.encode() for t in texts):
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(own) if s in seen for j in range(i, i + 50)}
        seen.update(own)
        assert found[k]["kept"] == bytes(b for i, b in enumerate(data) if i not in gone)
    # All regions of one anchor: hashes of the anchor, distinct codes, and one document for each.
    n = 1500
    part = pa.table({"anchors": [np.full(n, 7, np.uint32).tobytes()], "codes": [np.arange(n, dtype=np.uint32).tobytes()],
                     "tails": [bytes(n)], "ids": [np.arange(n).tobytes()]})
    codes = np.frombuffer(b"".join(repeated_text._shared_regions(part, repeated_text.HOT_REGIONS).column("found").to_pylist()), np.uint64)
    assert len(codes) == n and (codes >> np.uint64(62) == 3).all()
    # The same code under another anchor is another region.
    assert (codes >> np.uint64(40) & np.uint64(0x3FFFFF) == 7).all()


def test_packing_places_every_byte_once(docs, texts, nothing):
    rows = packing.pack(docs, (512, 1024, 2048)).collect()
    places = {}
    for r in rows:
        assert r["place"] + r["size"] <= r["sequence_length"]
        places.setdefault(r["sequence_id"], []).append((r["place"], r["place"] + r["size"]))
    assert all(a[1] <= b[0] for p in places.values() for a, b in zip(sorted(p), sorted(p)[1:]))
    assert sum(r["size"] for r in rows if r["doc_id"] == 35) == len(texts[35].encode())
    assert packing.pack(nothing).count() == 0


def test_packed_sequences_give_every_text_back(spark, docs, texts, nothing):
    again = [(35, made_text(6, 2500), "x", 1), (5, texts[5], "x", 1), (None, "another without id", "x", 1)]
    rows = docs.union(spark.createDataFrame(again, docs.schema))
    pieces = []
    for r in corpus_pipeline.pack_sequences(spark, rows, "").collect():
        assert len(r["content"]) <= r["sequence_length"]
        ends = r["places"][1:] + [len(r["content"])]
        pieces += [(i, start, bytes(r["content"][a:b])) for i, start, a, b in zip(r["doc_ids"], r["starts"], r["places"], ends)]
    expected = [(r["doc_id"], k, r["text"].encode()[k:k + 16384]) for r in rows.collect()
                for k in range(0, len((r["text"] or "").encode()), 16384)]
    assert sorted(pieces, key=repr) == sorted(expected, key=repr) and len({p[1] for p in pieces}) > 1
    assert packing.pack_texts(nothing).count() == 0


def test_quality_counts_and_missing_labels(spark, docs, texts, nothing):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    found = by_id(quality.judge_quality(docs, labels))
    assert found[35]["n_words"] == 3000 and found[30]["n_words"] == 0 and not found[32]["kept"] and found[1]["kept"]
    twice = spark.createDataFrame([(1, "a b c d e f a b c d e\nx\nx\n|")], "doc_id long, text string")
    assert tuple(quality.measure(twice).first())[1:6] == (14, 14, 1, 1, 10)
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.judge_quality(nothing, labels).count() == 0


def test_secrets_are_linked_only_within_reach(spark, docs, nothing):
    key = "Q7" * 20
    rows = [(1, f"user = bob {key}"), (2, key), (3, "user = bob " + "pad " * 80 + key), (4, "token: 'abcdef12'"), (5, None)]
    found = by_id(credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [len(found[k]["spans"]) for k in range(1, 6)] == [2, 0, 0, 1, 0]
    masked = by_id(credentials.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert masked[1]["text"] == "[secret] [secret]" and masked[2]["text"] == key and masked[5]["text"] is None
    assert credentials.mask_secrets(docs).columns == docs.columns and credentials.find_secrets(nothing).count() == 0


def test_language_and_toxicity_learn_from_labelled_rows(spark, docs, nothing):
    pick = random.Random(4)
    say = lambda stems: " ".join(pick.choice(stems) + pick.choice(stems) for _ in range(30))
    stems = {"en": ["the", "ing", "with"], "de": ["sch", "ung", "keit"], "fr": ["eau", "oi", "que"]}
    rows = [(k, say(stems[lang]) + (" vilest" if k % 2 else ""), lang, k % 2) for k, lang in enumerate(list(stems) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    found = by_id(language.identify_language(known, language.fit_language_model(known)))
    assert all(found[k]["lang_pred"] == lang for k, _, lang, _ in rows)
    odd = by_id(language.identify_language(docs, language.fit_language_model(known)))
    assert odd[30]["lang_pred"] == odd[31]["lang_pred"] == "und"
    assert language.identify_language(docs, language.fit_language_model(known.limit(0))).count() == docs.count()
    scored = by_id(toxicity.score_toxicity(known, toxicity.fit_tagger(known, known)))
    assert all((scored[k]["score"] >= 0.3) == bool(toxic) for k, _, _, toxic in rows)
    start, end, _ = scored[1]["spans"][0]
    assert rows[1][1][start:end] == "vilest"
    assert toxicity.score_toxicity(docs, toxicity.fit_tagger(known.limit(0), known)).count() == docs.count()


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    # Made-up documents: very many copies of a clean text, and few toxic ones.
    rows = [(k, "plain words that say nothing bad at all", 0) for k in range(3000)]
    rows += [(3000 + k, f"{made_text(k, 20)} vilest {made_text(k + 500, 20)}", 1) for k in range(60)]
    rows += [(4000 + k, made_text(k + 900, 40), 0) for k in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = by_id(toxicity.score_toxicity(known, toxicity.fit_tagger(known, known, lexicon_docs=400, sequence_docs=200)))
    toxic = [found[k]["score"] for k, _, label in rows if label]
    clean = [found[k]["score"] for k, _, label in rows if not label]
    assert min(toxic) > max(clean)


def test_packed_texts_hold_every_byte(spark, docs, texts):
    for fill_bytes in (1000, 1 << 20):
        held = {}
        for r in packing.pack_texts(docs, (64, 256), fill_bytes).collect():
            assert len(r["content"]) <= r["sequence_length"]
            for doc, start, at, end in zip(r["doc_ids"], r["starts"], r["places"], [*r["places"][1:], len(r["content"])]):
                held.setdefault(doc, []).append((start, bytes(r["content"][at:end])))
        joined = {doc: b"".join(piece for _, piece in sorted(pieces)).decode() for doc, pieces in held.items()}
        assert {k: t for k, t in joined.items() if k is not None} == {k: t for k, t in texts.items() if t}


def test_url_parts_rules_and_model(spark):
    pages = spark.createDataFrame([(1, "HTTP://A.Example.org/fr/x?q"), (2, "https://bad-bets.example.io"), (3, None), (4, "nowhere"),
                                   (5, "https://notexample.org/fr/")], "page_id long, url string")
    known = spark.createDataFrame([(f"http://{w}{k}.example.io/", b) for k in range(9) for w, b in (("bets", 1), ("news", 0))],
                                  "url string, blocked int")
    found = {r["page_id"]: r for r in urls.judge_urls(pages, {"example.org/fr/": "allow", "org/": "block"}, urls.fit_url_model(known)).collect()}
    assert tuple(found[1])[1:5] == ("a.example.org", "/fr/x", "example.org/fr/", "allow")
    assert found[2]["verdict"] == "block" and found[5]["rule"] == "org/"
    assert (found[3]["host"], found[4]["path"]) == ("", "")


def test_article_text_without_the_rest_of_the_page():
    page = ("<html><body><nav><a>Home</a></nav><article><h1>Title &amp; more</h1><p>First  <b>bold</b>\ntext.<p>Ok.</p>"
            "<div class='comment'>noise</div><script>var t='</p>'</script></article><footer>end</footer>")
    assert html_text.main_text(page) == "Title & more\nFirst bold text.\nOk."
    assert html_text.main_text("") == "" and re.search("plain", html_text.main_text("plain words"))


def test_article_marks_discard_no_content_outside_them():
    story = [made_text(k, 60) for k in range(4)]
    told = "".join(f"<p>{p}</p>" for p in story)
    links = "<ul>" + "<li><a href='/x'>more</a></li>" * 12 + "</ul>"
    page = f"<body><div>{told}</div>{links}<article><p>A teaser.</p></article></body>"
    assert html_text.main_text(page) == "\n".join(story)
    siblings = "".join(f"<article><h2>Part {k}</h2><p>{p}</p></article>" for k, p in enumerate(story))
    assert html_text.main_text(f"<main>{links}{siblings}</main>") == "\n".join(f"Part {k}\n{p}" for k, p in enumerate(story))


def test_wrappers_of_the_content_are_not_left_out():
    story = [made_text(k, 60) for k in range(3)]
    text, told = "\n".join(story), "".join(f"<p>{p}</p>" for p in story)
    article = f"<article>{told}</article>"
    around = "<nav><a>Home</a></nav>{}<div class='sidebar'><p>Some other pages</p></div><footer>The end of it</footer>"
    for wrapper in ("<div class='has-sidebar'>{}</div>", "<div class='content-sidebar-wrap'>{}</div>", "<form>{}</form>",
                    "<div class='sidebar'>{}</div>", "<form><div class='widget'>{}</div></form>"):
        for content in (article, f"<div>{told}</div>"):
            assert html_text.main_text(f"<body>{wrapper.format(around.format(content))}</body>") == text
    # Comments and linked articles stay out, however long they are.
    comments = f"<div id='comments'><article class='comment'><p>{made_text(9, 900)}</p></article></div>"
    teasers = "<aside><article><p>Another story, told in a few words</p></article></aside>"
    assert html_text.main_text(f"<body>{article}{teasers}{comments}</body>") == text
    assert html_text.main_text(f"<body><div class='social'>{article}</div>{comments}</body>") == text
    assert html_text.main_text("<nav><a>Home</a> <a>News</a></nav><footer>The end of it</footer>") == ""
    assert html_text.main_text(f"<nav><a>Home</a></nav><div class='comments'>{article}</div>") == text


def repeats_by_hand(rows):
    """``(bytes, removed, kept)`` of each row, for strings that also start in a row of smaller id."""
    first = {}
    for doc, text in rows:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(doc, first.get(text[at:at + 50], doc))
    for doc, text in rows:
        gone = {k for at in range(len(text) - 49) if first[text[at:at + 50]] < doc for k in range(at, at + 50)}
        yield doc, len(text), len(gone), bytes(b for k, b in enumerate(text) if k not in gone)


@pytest.mark.parametrize("hot_regions", [1000, 0])
def test_repeats_in_small_tables_and_rows_that_share_an_id(spark, hot_regions):
    base = made_text(1, 60)
    tables = [[(1, "short")], [(1, base[:60])],
              [(1, base), (2, made_text(2, 30) + base[40:200]), (2, base[100:300] + made_text(3, 20)), (3, base[:90] + "x" + base[91:])]]
    for rows in tables:
        found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), hot_regions).collect()
        got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found)
        assert got == sorted(repeats_by_hand([(doc, text.encode()) for doc, text in rows]))
