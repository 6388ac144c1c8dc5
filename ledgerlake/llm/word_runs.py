"""Runs of words that repeat over and over, found with a suffix automaton.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that no neighbouring word extends.
Loops of a text generator, repeated menu lines and filler look like this. For each text:

1. Every word of a run of ``LEAST_REPEATS`` periods occurs that often in it. Words for which that can't hold are
   barriers, and only the stretches between them are searched.
2. The suffix automaton of a stretch links each state to that of its longest suffix with other occurrences. Appending a
   word is an *access* to its state, as in a link-cut tree: it recolours the path from there to the root with the word's
   place. Before that, the path consists of segments whose strings last ended at one place each. If the distance from
   that place is at most the length of the segment's longest string, the text ends in a square of that period.
3. Each square is extended to its run in both directions, once for each run.

The links are known before the first access, so the segments lie in stacks on heavy paths: an access removes what it
covers and adds one segment on each of at most log n paths. Time is n log n for n words, whatever they are.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import offsets, raw, slices

LEAST_WORDS = 6
LEAST_REPEATS = 4

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length of each state's longest string, its suffix link, and the state of every prefix. State 0 is the root."""
    longest, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        moves.append({})
        link.append(0)
        p = last
        while p >= 0 and word not in moves[p]:
            moves[p][word] = state
            p = link[p]
        if p >= 0:
            target = moves[p][word]
            if longest[target] > longest[p] + 1:
                part = len(longest)
                longest.append(longest[p] + 1)
                moves.append(moves[target].copy())
                link.append(link[target])
                link[target] = part
                while p >= 0 and moves[p].get(word) == target:
                    moves[p][word] = part
                    p = link[p]
                target = part
            link[state] = target
        last = state
        prefixes.append(state)
    return longest, link, prefixes


def _heavy_paths(longest: list[int], link: list[int]) -> tuple[list[int], list[int]]:
    """Top of each state's heavy path, and the state's depth on it."""
    order = sorted(range(1, len(link)), key=longest.__getitem__)
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    top, depth = [0] * len(link), [0] * len(link)
    for state in order:
        above = link[state]
        if heavy[above] == state:
            top[state], depth[state] = top[above], depth[above] + 1
        else:
            top[state] = state
    return top, depth


def squares(words: list[int]):
    """``(end, period)`` of squares, with the smallest period of each run wherever its last two periods end."""
    longest, link, prefixes = suffix_automaton(words)
    top, depth = _heavy_paths(longest, link)
    # Segments of each path from the deepest to the shallowest: depth and longest string of its lowest state, last end.
    paths: dict[int, list[tuple[int, int, int]]] = {}
    for end, state in enumerate(prefixes):
        while state > 0:
            head, reach, length = top[state], depth[state], longest[state]
            segments = paths.setdefault(head, [])
            covered = -1
            while segments and segments[-1][0] <= reach:
                covered, held, before = segments.pop()
                if end - before <= held:
                    yield end, end - before
            if segments and covered < reach and end - segments[-1][2] <= length:
                yield end, end - segments[-1][2]
            segments.append((reach, length, end))
            state = link[head]


def stretch_runs(words: list[int], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run with so many words and periods, by start and period."""
    found, known = [], {}
    for end, period in squares(words):
        if known.get(period, -1) >= end:
            continue
        start, stop = end - 2 * period + 1, end + 1
        while start > 0 and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        known[period] = stop - 1
        if stop - start >= max(least_words, least_repeats * period):
            found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _open_stretches(words: np.ndarray, text: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int]]:
    """First and last place (exclusive) of stretches in which every word occurs often enough to be part of a run.

    ``words`` are numbers from 1, or 0 for barriers; ``text`` tells which text each of them belongs to.
    """
    place = np.flatnonzero(words)
    group = text[place]
    while len(place):
        _, kind, count = np.unique(group * (int(words.max()) + 1) + words[place], return_inverse=True, return_counts=True)
        often = count[kind] >= least_repeats
        place, before = place[often], group[often]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(before) != 0)
        group = np.cumsum(new) - 1
        long = np.bincount(group, minlength=1)[group] >= least_words if len(place) else new
        if often.all() and long.all():
            cuts = np.flatnonzero(new).tolist() + [len(place)]
            return [(int(place[a]), int(place[b - 1]) + 1) for a, b in zip(cuts[:-1], cuts[1:])]
        place, group = place[long], group[long]
    return []


def _numbered(words: list[bytes], least_repeats: int) -> np.ndarray:
    """A number from 1 for each word that the text has often enough for a run, 0 for all others."""
    often = {w: k for k, w in enumerate((w for w, n in Counter(words).items() if n >= least_repeats), 1)}
    return np.fromiter(map(often.get, words, repeat(0)), np.int64, len(words)) if often else np.zeros(len(words), np.int64)


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text of every row of ``docs``.

    Words are separated by ASCII white space and numbered from 0. ``collapsed`` joins the words by single spaces, without
    those that only repeat: all words of a run after its first period. A null, empty or blank text has no words and no
    runs. Repeated rows are treated alike. Other columns are ignored.
    """

    def search(batches):
        for batch in slices(batches, "text"):
            split = [text.split() for text in raw(batch, "text")]
            bounds = offsets([len(words) for words in split])
            coded = np.concatenate([_numbered(words, least_repeats) for words in split])
            runs: list[list[dict]] = [[] for _ in split]
            owner = np.repeat(np.arange(len(split)), np.diff(bounds))
            for first, stop in _open_stretches(coded, owner, least_words, least_repeats):
                doc = int(owner[first])
                for start, length, period in stretch_runs(coded[first:stop].tolist(), least_words, least_repeats):
                    runs[doc].append({"start": first - int(bounds[doc]) + start, "length": length, "period": period})
            collapsed = []
            for words, own in zip(split, runs):
                if own:
                    keep = np.ones(len(words), bool)
                    for run in own:
                        keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
                    words = [words[k] for k in np.flatnonzero(keep).tolist()]
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(runs, _RUN_TYPE),
                 pa.array(collapsed, pa.binary()).cast(pa.string(), safe=False)], names=["doc_id", "n_words", "runs", "collapsed"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the number of runs, the one with most repetitions, and digests of all runs and of ``collapsed``.

    Of runs with equal ``length / period`` the first one counts, then the one of shorter period. ``exponent_milli`` is
    that ratio in thousandths, rounded down. Without a run, the columns about it are null.
    """
    # Ratios are compared by cross-multiplication, so nothing is rounded.
    more = "r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(slice(runs, 2, size(runs)), get(runs, 0), (best, r) -> if({more}, r, best))")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return find_runs(docs).withColumn("best", best).select(
        "doc_id", "n_words", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
