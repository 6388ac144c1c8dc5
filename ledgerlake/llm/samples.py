"""Bounded samples of labelled texts to fit models on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stage


def text_key():
    return F.xxhash64("text").alias("key")


def sample_texts(docs: DataFrame, labelled: DataFrame, label: str, texts_per_value: int) -> DataFrame:
    """``text`` and ``label`` of up to ``texts_per_value`` distinct texts for each value of the label, stored.

    ``labelled`` has the ``key`` of each labelled text in ``docs`` and its label, but no texts: only those chosen are ever
    moved. Copies count as one text, with the largest of their labels. Texts of smallest key are chosen, which is as good
    as chance and gives the same sample each time. A label with fewer texts gives all it has.
    """
    distinct = stage(labelled.dropna().groupBy("key").agg(F.max(label).alias(label)), "labelled_texts")
    values = [r[0] for r in distinct.select(label).distinct().collect()]
    if not values:
        return docs.select("text").limit(0).withColumn(label, F.lit(None).cast(dict(labelled.dtypes)[label]))
    chosen = stage(reduce(DataFrame.union, [distinct.filter(F.col(label) == v).orderBy("key").limit(texts_per_value) for v in values]), "chosen")
    # At most texts_per_value rows of 16 bytes or so for each label.
    found = docs.select("text", text_key()).join(F.broadcast(chosen), "key")
    return stage(found.groupBy("key", label).agg(F.first("text").alias("text")).select("text", label), "sample")
