"""URL filtering: explicit host and path rules first, then a logistic regression on character n-grams.

The regression reads hashed 3- to 5-grams of the host and of the path, told apart, and learns from a small table of
labelled URLs.
"""

from __future__ import annotations

from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.linear import fit_logistic, sigmoid

BUCKETS = 1 << 13
MAX_LABELLED = 5000
BLOCK_FROM = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that begins with the rule's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct n-grams of one URL."""
    found = set()
    for mark, part in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for n in (3, 4, 5):
            found.update(mark + part[k:k + n] for k in range(len(part) - n + 1))
    return np.array([crc32(g.encode("utf-8", "replace")) % BUCKETS for g in found], np.int64)


def fit_url_model(labelled: DataFrame, max_rows: int = MAX_LABELLED) -> np.ndarray:
    """Weights learned from ``url`` and ``blocked`` (1 or 0) of at most ``max_rows`` rows, picked by a hash of the URL.

    Rows with a null are left out. With no row left every URL gets the score 0.
    """
    urls = labelled.select("url", "blocked").dropna().dropDuplicates().orderBy(F.xxhash64("url"), "url", "blocked")
    rows = urls.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked").limit(max_rows).collect()
    if not rows:
        return np.append(np.zeros(BUCKETS, np.float32), np.float32(-50))
    x = np.zeros((len(rows), BUCKETS), np.float32)
    for row, r in zip(x, rows):
        grams = _grams(r["host"], r["path"])
        row[grams] = 1 / np.sqrt(len(grams)) if len(grams) else 0
    return fit_logistic(x, np.array([float(r["blocked"]) for r in rows]))


def judge_urls(pages: DataFrame, rules: dict[str, str], weights: np.ndarray) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` for every row.

    ``rules`` maps ``host/path-prefix`` to ``allow`` or ``block``; where none fits, a score of at least one half
    blocks. A null URL or one without ``://`` has an empty host and path. Other columns are ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    def score(batches):
        for batch in batches:
            scores = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                grams = _grams(host, path)
                scores.append(float(sigmoid(weights[grams].sum() / max(1, len(grams)) ** 0.5 + weights[-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    kind = dict(pages.dtypes)["page_id"]
    scored = parts.mapInArrow(score, f"page_id {kind}, host string, path string, score double")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")
    verdict = reduce(lambda v, r: F.when(F.col("rule") == r, rules[r]).otherwise(v), rules, learned)
    return scored.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
