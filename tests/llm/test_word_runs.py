"""Runs of repeated words against a search of every period. All texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

import pytest

from ledgerlake.llm.word_runs import find_runs, run_report, stretch_runs


def runs_by_hand(words, least_words=6, least_repeats=4):
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            shorter = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if stop > start and length >= max(least_words, least_repeats * period) and not shorter:
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_words, least_repeats", [(6, 4), (2, 2), (4, 3)])
def test_stretches_match_a_search_of_every_period(least_words, least_repeats):
    pick = random.Random(least_repeats)
    for _ in range(800):
        kinds, size, period = pick.choice([1, 2, 3, 4]), pick.randrange(50), pick.randrange(1, 7)
        words = [pick.randrange(kinds) for _ in range(size)]
        words = [words[k % period] if k < size * 2 // 3 else w for k, w in enumerate(words)] if pick.random() < 0.5 else words
        assert stretch_runs(words, least_words, least_repeats) == runs_by_hand(words, least_words, least_repeats)


TEXTS = {
    1: "menu home about menu home about menu home about menu home about end",
    2: "na " * 5000 + "batman",
    3: "a b a b a b a b a b  c c c c c c\tc a b a b a b a b",
    4: "every word is another one here",
    5: None,
    6: "",
    7: " \n ",
    8: "x x x x x",
    9: "tock tick " * 4 + "é é é é é é",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "extra") for k, t in TEXTS.items()] + [(1, TEXTS[1], "copy"), (None, TEXTS[3], "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string")


def test_whole_texts_with_odd_rows(docs):
    rows = find_runs(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        words = (TEXTS[row["doc_id"] or 3] or "").split()
        runs = runs_by_hand(words) if len(words) < 1000 else [(0, 5000, 1)]
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_report_names_the_run_with_most_repetitions(docs):
    for row in run_report(docs.filter("doc_id <> 2")).collect():
        words = (TEXTS[row["doc_id"]] or "").split()
        runs = runs_by_hand(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()


def test_empty_table(docs):
    assert run_report(docs.limit(0)).count() == 0
