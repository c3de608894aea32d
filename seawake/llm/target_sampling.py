"""Importance resampling of a corpus towards the word distribution of target texts.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in
lower case. A feature is a run of 1 to ``longest`` words joined by one space, counted as often
as it occurs and hashed into a bucket. Each bucket gains the log of its share among target
features over its share among corpus features. A document's weight is the sum over its
features. Gumbel noise from a hash of the id is added, and the documents of the highest scores
are drawn, in proportion to their weights and without replacement.

Each batch of texts interns its features in an open-addressed NumPy table. Its keys are xxhash64
values, and a slot is shared only by equal bytes. So a distinct feature is hashed to its bucket once,
and the occurrences only hold the number of their slot.

Null, empty and wordless texts have no features and weight 0. Repeated rows of a document are
scored alike and take ranks of their own. Rows without an id are ranked last among equal scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.llm.contamination import PLAIN
from seawake.llm.tables import running_start, written

BUCKETS = 10_000
#: Gains and noise are whole thousandths of a natural logarithm.
UNIT = 1000


def intern(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each occurrence, and for each slot the occurrence that holds it, or -1."""
    import xxhash

    keys = np.fromiter(map(xxhash.xxh64_intdigest, features), np.uint64, len(features))
    size = 1 << (2 * len(features)).bit_length()
    holder = np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    seeking = np.arange(len(features))
    while len(seeking):
        at = slots[seeking]
        free = holder[at] < 0
        holder[at[free]] = seeking[free]
        held = holder[at]
        same = keys[held] == keys[seeking]
        same[same] = features[held[same]] == features[seeking[same]]
        seeking = seeking[~same]
        slots[seeking] = (slots[seeking] + 1) % size
    return slots, holder


class FeatureBatch(NamedTuple):
    """The features of some texts: per text its words and the end of its features, per feature its slot."""

    words: np.ndarray
    ends: np.ndarray
    slots: np.ndarray
    slot_buckets: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], longest: int, buckets: int) -> FeatureBatch:
        words = [(text or "").encode().translate(PLAIN).split() for text in texts]
        found = words if longest == 1 else [[b" ".join(own[i:i + n]) for n in range(1, longest + 1)
                                             for i in range(len(own) - n + 1)] for own in words]
        features = np.array([feature for own in found for feature in own] + [None], object)[:-1]
        slots, holder = intern(features)
        slot_buckets = np.full(len(holder), -1)
        used = np.flatnonzero(holder >= 0)
        slot_buckets[used] = [zlib.crc32(feature) % buckets for feature in features[holder[used]]]
        return cls(np.array(list(map(len, words)), np.int64), np.cumsum([0, *map(len, found)]), slots, slot_buckets)

    def counts(self, buckets: int) -> np.ndarray:
        """Features in each bucket."""
        in_slot = np.bincount(self.slots, minlength=len(self.slot_buckets))
        sums = np.zeros(buckets, np.int64)
        np.add.at(sums, self.slot_buckets[in_slot > 0], in_slot[in_slot > 0])
        return sums

    def weights(self, gains: np.ndarray) -> np.ndarray:
        """Each text's sum of gains."""
        so_far = np.cumsum([0, *gains[self.slot_buckets[self.slots]]], dtype=np.int64)
        return so_far[self.ends[1:]] - so_far[self.ends[:-1]]


def _batches(column: pa.Array, longest: int, buckets: int, rows: int = 500) -> Iterator[FeatureBatch]:
    for first in range(0, len(column), rows):
        yield FeatureBatch.of(column.slice(first, rows).to_pylist(), longest, buckets)


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket. Each task sends one row for a bucket that it met."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in _batches(batch.column(0), longest, buckets):
                sums += some.counts(buckets)
        met = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(sums[met])], ["bucket", "n"])

    sums = np.zeros(buckets, np.int64)
    for row in (texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        sums[row["bucket"]] = row["n"]
    return sums


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight; every bucket counts one feature more than it holds."""
    in_target, in_corpus = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    return np.array([math.floor(UNIT * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int) -> DataFrame:
    """Per document its number of words and of features, and its weight."""
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(some.words, np.diff(some.ends), some.weights(shared.value))
                     for some in _batches(batch.column(1), longest, len(shared.value))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(np.concatenate, zip(*found)))],
                                                 [id_col, "n_words", "n_features", "weight"])

    kind = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(apply, f"`{id_col}` {kind}, n_words bigint, n_features bigint, weight bigint")


def noise(id_col: str, seed: int) -> Column:
    """Gumbel noise from the first 32 bits of the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-UNIT * F.log(-F.log(unit)))


def draw_towards(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 10,
                 least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and ``rank`` among those drawn, else null.

    Drawn are ``percent`` of the documents of at least ``least_words`` words. Equal scores are
    ordered by id. The documents are sorted over ranges of scores, and only the sizes of these
    ranges meet in one place.
    """
    gains = bucket_gains(bucket_counts(target, text_col, longest, buckets), bucket_counts(docs, text_col, longest, buckets))
    scored = written(weigh(docs, gains, id_col, text_col, longest).withColumn("score", F.col("weight") + noise(id_col, seed)),
                     "scores")
    result = [id_col, "n_features", "weight", "score"]
    order = [F.desc("score"), F.asc_nulls_last(id_col)]
    entrants = scored.where(F.col("n_words") >= least_words)
    sorted_ = written(entrants.repartitionByRange(*order).sortWithinPartitions(*order)
                      .select(*result, F.monotonically_increasing_id().alias("place")), "ranking")
    # A place holds the number of the range in its upper bits and the row within it in the lower 33.
    sorted_ = sorted_.withColumn("range", F.shiftright("place", 33))
    starts = running_start(sorted_.groupBy("range").agg(F.count("*").alias("rows")), "range", "rows").select("range", "before")
    drawn = entrants.count() * percent // 100
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = sorted_.join(starts, "range").select(*result, F.when(rank <= drawn, rank).alias("rank"))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words)
                              .select(*result, F.lit(None).cast("long").alias("rank")))
