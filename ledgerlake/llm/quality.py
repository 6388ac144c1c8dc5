"""Quality rules whose cutoffs are risk-controlled: a limited share of good documents may be rejected.

Fixed rules reject texts that are too short or mostly repetition. Further signals (symbols, exclamation marks and
repeated lines, each per 100 words) have no cutoff of their own: labelled documents choose it. For each length
band and signal the cutoffs are tested from the loosest to the strictest, each by the exact binomial probability of
seeing so few rejections among the good documents if the true rate were above the limit, of which each signal of a
band has an equal part. Testing stops at the first cutoff that fails, so the order costs no correction; bands and
signals share the error level (Bonferroni). A signal without enough good documents in a band gets no cutoff there and
rejects nothing.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import SPACE, let, split_words
from ledgerlake.session import stage, table_path

MIN_WORDS = 10
MAX_REPEAT_PCT = 20
BAND_STARTS = (0, 200, 800)
SIGNALS = ("symbol_pct", "exclamation_pct", "dup_line_pct")
CUTOFFS = (200.0, 100.0, 50.0, 20.0, 10.0, 5.0, 2.0, 1.0)
FALSE_REJECTION_LIMIT = 0.02
ERROR_LEVEL = 0.05


def _repeated_words(words: Column, size: int = 5) -> Column:
    """Number of words inside windows of ``size`` words that occur at least twice in the text."""

    def windows(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(size)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda s: F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"])
                                                  | F.get(s, k + 1)["h"].eqNullSafe(x["h"])))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, i: F.struct((i + size).alias("end"), (s["n"] + i + size - F.greatest(i, s["end"])).alias("n")),
            lambda s: s["n"])

    def count(codes: Column) -> Column:
        hashed = let(windows(codes), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        return F.when(F.size(codes) > size, hashed).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id``, ``carried`` columns and the counts behind the rules for every row; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(SPACE.replace("[", "[^")))
    without_symbols = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), "#*$%&|<>", F.col("text"))
    return docs.select("doc_id", *carried, text.alias("text")).withColumn("words", split_words(F.col("text"))).select(
        "doc_id", *carried,
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.octet_length("text") - F.octet_length(without_symbols)).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(words).cast("bigint").alias("n_repeat_words"),
        (F.octet_length("text") - F.octet_length(F.replace(F.col("text"), F.lit("!"), F.lit("")))).cast("bigint")
        .alias("n_exclamations"),
    )


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))


def _with_signals(measured: DataFrame) -> DataFrame:
    per_100 = lambda name: F.coalesce(F.try_divide(100.0 * F.col(name), F.col("n_words")), F.lit(0.0))
    band = reduce(lambda found, k: F.when(F.col("n_words") >= BAND_STARTS[k], k).otherwise(found),
                  range(1, len(BAND_STARTS)), F.lit(0))
    return measured.withColumns({"band": band, "symbol_pct": per_100("n_symbols"),
                                 "exclamation_pct": per_100("n_exclamations"), "dup_line_pct": per_100("n_dup_lines")})


def _chance_of_so_few(k: Column, n: Column, rate: float) -> Column:
    """Binomial probability of at most ``k`` successes in ``n`` trials at ``rate``; 1 where ``k`` is no less than expected."""
    odds = F.log(F.lit(rate / (1 - rate)))
    first = n * F.log1p(F.lit(-rate))
    step = lambda s, i: let(s["term"] + F.log((n - i + 1) / i) + odds, lambda t: F.struct(
        t.alias("term"), (s["sum"] + F.exp(t)).alias("sum")))
    tail = F.aggregate(F.slice(F.sequence(F.lit(0).cast("bigint"), k), F.lit(2), k.cast("int") + 1),
                       F.struct(first.alias("term"), F.exp(first).alias("sum")), step, lambda s: s["sum"])
    return F.when(k >= rate * n, 1.0).otherwise(tail)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = FALSE_REJECTION_LIMIT,
                   error: float = ERROR_LEVEL) -> DataFrame:
    """Strictest safe cutoff of each signal in each length band: at most one row per band and signal.

    ``limit`` bounds the share of good documents (``quality`` 1) that the signals together reject in a band, so each of
    them may reject its part of it; all bounds hold together with probability 1 - ``error``. Null ids are ignored; a document with several labels counts once,
    as good only if all its labels are.
    """
    good = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
    held = _with_signals(measured.filter(~_base_failed())).join(good.select("doc_id"), "doc_id", "left_semi")
    counts = held.groupBy("band").agg(F.count("*").alias("n"), *[
        F.count_if(F.col(s) > c).alias(f"{s}_{k}") for s in SIGNALS for k, c in enumerate(CUTOFFS)])
    tests = F.array(*[F.struct(F.lit(s).alias("signal"), F.lit(c).alias("cutoff"), F.col(f"{s}_{k}").alias("k"))
                      for s in SIGNALS for k, c in enumerate(CUTOFFS)])
    safe = _chance_of_so_few(F.col("k"), F.col("n"), limit / len(SIGNALS)) <= error / (len(SIGNALS) * len(BAND_STARTS))
    so_far = W.partitionBy("band", "signal").orderBy(F.desc("cutoff"))
    return (counts.select("band", "n", F.inline(tests)).withColumn("safe", F.min(safe).over(so_far))
            .filter("safe").groupBy("band", "signal").agg(F.min("cutoff").alias("cutoff")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    The cutoffs have at most one row for each length band and signal, so they are read into the expression.
    """
    table = {(r["band"], r["signal"]): r["cutoff"] for r in cutoffs.collect()}
    over = [(F.col("band") == band) & (F.col(signal) > cutoff) for (band, signal), cutoff in sorted(table.items())]
    rejected = reduce(Column.__or__, over, F.lit(False))
    return (_with_signals(measured).withColumn("base_failed", _base_failed())
            .withColumn("kept", ~(F.col("base_failed") | rejected)))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, signals and verdict of every row of ``docs``, with cutoffs chosen from the labelled ones."""
    measured = stage(measure(docs), "quality_counts")
    return judge(measured, choose_cutoffs(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns as they are."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    measured = stage(measure(rows, "row"), "quality_counts")
    return judge(measured, choose_cutoffs(measured, labels)).filter("kept").select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(spark.read.parquet(table_path(source_dir, "documents")),
                           spark.read.parquet(table_path(source_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", *SIGNALS)
