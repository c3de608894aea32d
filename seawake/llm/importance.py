"""Quality filtering by importance resampling.

Two generative models over hashed word n-grams describe texts: one learned from documents
labelled good, one from all documents. The log of their ratio, summed over a text's distinct
n-grams, is its log importance weight. Adding Gumbel noise to the log weights and taking the
k greatest draws k documents without replacement in proportion to their weights.

The two models share the probability of an n-gram whose counts agree within sampling error,
and the gain from one n-gram is capped: common words must not make up for an abusive one.
The noise comes from a hash of the document id, so a repeated run draws the same documents.

Null and empty texts have weight 1 (log 0). Labels that repeat a document count once, and
labels with a null are left out. Without good labels every weight is 1. Repeated rows of a
document are drawn together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.llm.tables import written

BUCKETS = 1 << 18
#: Standard errors by which counts of single words and of pairs must differ from all texts'.
NOTABLE = np.repeat([2.0, 4.0], BUCKETS)
#: Default bound of what one n-gram adds to a log weight.
MOST_GAIN = 0.05
#: ASCII in lower case, with the marks that end a clause as blanks.
FOLD = bytes(32 if b in b".,;:" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Buckets of the text's distinct words, then of its distinct pairs of neighbours."""
    import xxhash

    words = (text or "").encode().translate(FOLD).split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) >> np.uint64(40)
    found = np.zeros(2 * BUCKETS, bool) if len(words) > 20_000 else None
    both = np.concatenate([codes % BUCKETS, pairs % BUCKETS + BUCKETS]).astype(np.int64)
    if found is None:
        return np.unique(both)
    found[both] = True
    return np.flatnonzero(found)


def bucket_counts(docs: DataFrame, text_col: str, good_col: str) -> DataFrame:
    """Documents that hold each bucket: ``everywhere`` and among the good ones, ``good``.

    Bucket -1 counts the documents themselves.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2 * BUCKETS + 1), np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
                held = np.append(features(text.as_py()), -1)
                sums[0, held] += 1
                if good:
                    sums[1, held] += 1
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(np.where(used == 2 * BUCKETS, -1, used)), pa.array(sums[0, used]),
                                          pa.array(sums[1, used])], ["bucket", "everywhere", "good"])

    return (docs.select(F.col(text_col).cast("string"), good_col)
            .mapInArrow(count, "bucket bigint, everywhere bigint, good bigint")
            .groupBy("bucket").agg(F.sum("everywhere").alias("everywhere"), F.sum("good").alias("good")))


def log_ratios(counts: pd.DataFrame, most_gain: float = MOST_GAIN) -> np.ndarray:
    """Each bucket's log ratio of the good model to the model of all texts, at most ``most_gain``."""
    sums = np.zeros((2, 2 * BUCKETS + 1))
    sums[:, counts["bucket"].to_numpy(np.int64)] = counts[["everywhere", "good"]].to_numpy().T
    (everywhere, documents), (good, labelled) = ((row[:-1], row[-1]) for row in sums)
    if not labelled:
        return np.zeros(2 * BUCKETS, np.float32)
    expected = everywhere * labelled / documents
    ratio = np.minimum(np.log((good + 0.5) / (expected + 0.5)), most_gain)
    return np.where(np.abs(good - expected) < NOTABLE * np.sqrt(expected + 1), 0, ratio).astype(np.float32)


def learn_weights(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  most_labels: int = 100_000, most_gain: float = MOST_GAIN) -> np.ndarray:
    """Fit both models in one pass. At most ``most_labels`` labels, chosen by hash, define good texts."""
    chosen = (labels.select(id_col, "quality", "toxic").dropna().orderBy(F.xxhash64(id_col), id_col).limit(most_labels)
              .groupBy(id_col).agg((F.min("quality") == 1).alias("fine"), (F.max("toxic") == 0).alias("civil"))
              .select(id_col, (F.col("fine") & F.col("civil")).alias("__good")))
    marked = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col, "left")
    return log_ratios(bucket_counts(marked, text_col, "__good").toPandas(), most_gain)


def log_weight(docs: DataFrame, ratios: np.ndarray, text_col: str = "text") -> Column:
    """The log importance weight of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(shared.value[features(t)].sum(dtype=np.float64)) for t in texts], dtype="float64")

    return weigh(F.col(text_col).cast("string"))


def gumbel(id_col: str, seed: int) -> Column:
    """Standard Gumbel noise from a hash of the id."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(-F.log(unit))


def kth_greatest(df: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The exact k-th greatest value: ever finer histograms until few values are left to sort."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while True:
        within = df.where(F.col(column).between(low, high))
        width = (high - low) / 1024
        if width == 0 or low + width == low:
            return high
        bins = within.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(1023)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("least"), F.max(column).alias("most")).orderBy(F.desc("bin")).collect()
        for row in bins:
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["least"], row["most"]
        if row["n"] <= few:
            return sorted((r[0] for r in df.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)[k - 1]


def draw(docs: DataFrame, weigh: Column, id_col: str, k: int | None, least_log_weight: float, seed: int) -> tuple[DataFrame, float]:
    """Every document's ``log_weight`` and ``draw_key``, and the least key that is drawn."""
    scores = written(docs.select(id_col, weigh.alias("log_weight"))
                     .withColumn("draw_key", F.col("log_weight") + gumbel(id_col, seed)), "weights")
    size = scores.where(F.col("log_weight") >= least_log_weight).count() if k is None else min(k, scores.count())
    return scores, kth_greatest(scores, "draw_key", size) if size else float("inf")


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int | None = None,
             least_log_weight: float = -3.0, seed: int = 17, most_gain: float = MOST_GAIN) -> DataFrame:
    """Draw ``k`` documents. All their columns stay; ``log_weight`` and ``draw_key`` are added unless they have such columns.

    An infinite ``most_gain`` draws in exact proportion to the ratio of the two models.

    By default k is the number of documents whose log weight reaches ``least_log_weight``, so
    the size of the sample follows the quality of the corpus. Weighing the texts once more
    costs less than moving them to their weights.
    """
    weigh = log_weight(docs, learn_weights(docs, labels, id_col, text_col, most_gain=most_gain), text_col)
    _, least = draw(docs, weigh, id_col, k, least_log_weight, seed)
    drawn = (docs.withColumn("__weight", weigh).withColumn("__key", F.col("__weight") + gumbel(id_col, seed))
             .where(F.col("__key") >= least))
    added = {"log_weight": "__weight", "draw_key": "__key"}
    return drawn.select(*docs.columns, *(F.col(own).alias(name) for name, own in added.items() if name not in docs.columns))


def quality_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ids of the documents drawn from the whole corpus, with their log weights."""
    weigh = log_weight(docs, learn_weights(docs, labels))
    scores, least = draw(docs, weigh, "doc_id", None, -3.0, 17)
    return scores.where(F.col("draw_key") >= least)
