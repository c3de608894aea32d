"""Near duplicates among texts: word shingles with Jaccard similarity of 0.75 or more.

A text's set holds its distinct runs of five words. Its parity sketch cuts the range of hash
values into slices and keeps for each slice the exclusive-or of the hashes that fall there,
so a slice differs only where the two sets differ. Similar sets of one size band differ in
few elements, and by the pigeonhole principle most of their slices are equal. Texts that
share a slice are candidates. A second sketch keeps one parity bit for each place of a hash
range. Two such sketches differ in no more bits than their sets differ in elements, so most
false candidates go before any text is moved. The others are verified on their whole sets.

Groups of copies never become all pairs. Equal sets are one class, and in each slice's bucket
the members meet a few representatives, drawn by how much they share with all others. That
joins nearly every group.

What is still apart is then searched exactly. Two linked sets have in common at least one of the
rarest quarter of either's shingles, in any order of shingles that all texts share. Only texts of
different groups meet there, and the largest group of a shingle never meets itself. Texts that
hold a common passage, or many edits of their own, have no such shingle in common and cost nothing.
By default a text takes part if it shares any slice with another one. At the threshold a quarter
of ``SLICES`` stay equal, so a linked pair shares none in about two of a million cases. With
``exact`` every text takes part and no link is lost, which shuffles more data.

Null, empty and wordless texts have empty sets and link with nothing. Texts of fewer than
five words count as one shingle. Every row is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from seawake.llm.components import connected_components
from seawake.llm.tables import written

WORDS, SLICES, PER_SLICE, BAND = 5, 48, 5, 1.5
LEAST_SHARED, HEADS = 3, 4
#: Places of the table of shingle counts, which has this size for any number of texts.
PLACES = 1 << 17
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    import xxhash

    # Words are parted by ASCII white space alone, as bytes.split does it.
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(codes))
    if not width:
        return codes
    joined = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - width + 1 + i]
    return np.unique(_mixed(joined))


def slice_keys(held: np.ndarray, per_slice: int = PER_SLICE, slices: int = SLICES) -> np.ndarray:
    """Keys of the set's parity slices, for its own size band and, if near, the next one."""
    band = int(np.floor(np.log(len(held)) / np.log(BAND) + 1e-9))
    keys = []
    for at in (band, band + 1) if len(held) >= 0.75 * BAND ** (band + 1) else (band,):
        parts = max(2, int(np.ceil(BAND ** (at + 1) / per_slice)))
        sketches = np.arange(-(-slices // parts), dtype=np.uint64)[:, None]
        codes = _mixed(held[None, :] + (sketches + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
        place = ((codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)) + sketches * np.uint64(parts)
        used = place < slices
        place, codes = place[used], codes[used]
        order = np.argsort(place, kind="stable")
        place, codes = place[order], codes[order]
        if len(place):
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            parity = np.bitwise_xor.reduceat(codes, first)
            keys.append(_mixed(parity ^ _mixed(place[first] + np.uint64(at << 32))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def parity_bits(held: np.ndarray) -> bytes:
    """One parity bit for each place of the hashes; two to four places for each of the set's shingles."""
    places = max(64, 2 << int(len(held)).bit_length())
    odd = np.bincount((held & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def differing_bits(bits: bytes, others: bytes) -> int:
    """In how many places two sketches differ: at most as many as their sets differ in elements.

    The longer sketch is folded to the length of the shorter one.
    """
    if len(bits) < len(others):
        bits, others = others, bits
    whole, size = int.from_bytes(bits, "little"), 8 * len(bits)
    while size > 8 * len(others):
        size //= 2
        whole = (whole >> size) ^ (whole & ((1 << size) - 1))
    return (whole ^ int.from_bytes(others, "little")).bit_count()


def sketch_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document ``id``, ``n_shingles``, ``same`` (equal for equal sets), ``slices`` and ``bits``."""
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch.column(1)]
            keys = [slice_keys(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array([parity_bits(s) if len(s) else None for s in sets], pa.binary())],
                ["id", "n_shingles", "same", "slices", "bits"])

    return slim.mapInArrow(sketch, "id bigint, n_shingles bigint, same binary, slices array<bigint>, bits binary")


@lru_cache(maxsize=4)
def _remembered(text: str) -> np.ndarray:
    return shingles(text)


@F.pandas_udf(BooleanType())
def similar(texts: pd.Series, others: pd.Series) -> pd.Series:
    """Whether two texts' sets reach the similarity, counted exactly."""
    def pair(text: str, other: str) -> bool:
        a, b = shingles(text), _remembered(other)
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= 75 * (len(a) + len(b) - common) and common > 0

    return pd.Series([pair(t, o) for t, o in zip(texts, others)], dtype="bool")


@F.pandas_udf(BooleanType())
def within_reach(bits: pd.Series, others: pd.Series, sizes: pd.Series) -> pd.Series:
    """Whether two sets could be similar. Similar ones differ in at most a seventh of their ``sizes`` together."""
    return pd.Series([7 * differing_bits(b, o) <= n for b, o, n in zip(bits, others, sizes)], dtype="bool")


def _met_in_slices(members: DataFrame) -> DataFrame:
    """Pairs of a text (``id``) and a representative (``other``) that share enough slices.

    ``members`` has ``slice``, ``id`` and ``weight``. The first representative is the member of
    greatest weight, the others are drawn by weight.
    """
    def head(n: int) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(n), "id"), F.lit(1000)) / 1000.0 if n else F.lit(1.0)
        return F.max(F.struct((F.col("weight") * chance).alias("draw"), "id"))["id"]

    heads = members.groupBy("slice").agg(F.array_distinct(F.array(*map(head, range(HEADS)))).alias("heads"))
    return (members.join(heads, "slice").select("id", F.explode("heads").alias("other")).where("id <> other")
            .groupBy("id", "other").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= LEAST_SHARED).select("id", "other"))


def _places(held: np.ndarray) -> np.ndarray:
    return (held % np.uint64(PLACES)).astype(np.int64)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall in each place."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(PLACES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(sums, _places(shingles(text.as_py())), 1)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["place", "n"])

    found = (texts.select("text").mapInArrow(count, "place bigint, n bigint")
             .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(PLACES, np.float32)
    counts[found["place"].to_numpy(np.int64)] = found["n"].to_numpy(np.float32)
    return counts


def rarest(held: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The set's rarest shingles, as many as any similar set must meet at least once."""
    kept = len(held) - -(-75 * len(held) // 100) + 1
    return held[np.lexsort((held, counts[_places(held)]))[:kept]]


def _met_in_rare_shingles(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of texts from different groups that could still be similar."""
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([rarest(s, counts.value).view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "size", "rare"])

    held = written(texts.select("id", "text").mapInArrow(pick, "id bigint, size bigint, rare array<bigint>"), "rare").join(groups, "id")
    largest = (held.select("component", F.explode("rare").alias("shingle"))
               .groupBy("shingle", "component").agg(F.count("*").alias("n"))
               .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", "largest"))
    spread = (held.select("id", "size", "component", "rare", F.posexplode("rare").alias("at", "shingle"))
              .withColumn("before", F.expr("get(rare, at - 1)")).drop("rare"))
    mixed = written(spread.join(largest, "shingle"), "mixed")
    a, b = mixed.where("component <> largest").alias("a"), mixed.alias("b")
    # A pair meets at its first shingle in common: the ones before it differ, and both sets have enough left to share.
    return (a.join(b, F.col("a.shingle") == F.col("b.shingle"))
            .where("a.component <> b.component AND (b.component = b.largest OR a.id > b.id)")
            .where("7 * least(a.size - a.at, b.size - b.at) >= 3 * (a.size + b.size)")
            .where("NOT coalesce(a.before = b.before, false)")
            .select(F.greatest("a.id", "b.id").alias("id"), F.least("a.id", "b.id").alias("other")).distinct())


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar, as links ``a``-``b``.

    Pairs are written before they meet sketches and texts: their size is known then, and few pairs move no texts.
    """
    def beside(table: DataFrame) -> DataFrame:
        return table.select(*(F.col(c).alias("other" if c == "id" else f"other_{c}") for c in table.columns))

    sketches = sets.select("id", "n_shingles", "bits")
    both = F.col("n_shingles") + F.col("other_n_shingles")
    near = written(written(pairs, "met").join(sketches, "id").join(beside(sketches), "other")
                   .where(within_reach("bits", "other_bits", both)).select("id", "other"), "near")
    others = beside(texts).join(near.select("other"), "other", "left_semi")
    return written(near.join(texts, "id").join(others, "other").where(similar("text", "other_text"))
                   .select(F.col("id").alias("a"), F.col("other").alias("b")), "pairs")


def link_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exact: bool = False) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable."""
    sketches = written(sketch_texts(docs, id_col, text_col), "sketches")
    classes = written(sketches.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("id")), "sets")
    members = (sketches.select("id", "slices").join(classes.select("id"), "id", "left_semi")
               .select("id", F.explode("slices").alias("slice")))
    crowded = members.groupBy("slice").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(crowded, "slice"), "slices")
    # Of many edited copies the least edited shares the most slices with the others.
    involved = written(members.groupBy("id").agg(F.sum("size").alias("weight")), "involved")
    searched = classes.select("id") if exact else involved.select("id")
    texts = written(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
                    .join(searched, "id", "left_semi"), "texts")
    sets = sketches.select("id", "n_shingles", "bits").where("n_shingles > 0")
    links = _linked(_met_in_slices(members.join(involved, "id")), sets, texts)
    found = written(connected_components(links), "groups")
    groups = written(searched.join(found, F.col("id") == F.col("node"), "left")
                     .select("id", F.coalesce("component", "id").alias("component")), "groups")
    late = _linked(_met_in_rare_shingles(texts, groups), sets, texts)
    found = written(connected_components(links.unionByName(late)), "groups")
    heads = (classes.join(found, F.col("id") == F.col("node"), "left")
             .select("same", F.coalesce("component", "id").alias("head")))
    return (sketches.select("id", "n_shingles", "same").join(heads, "same", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("head", "id").alias("component_id")))


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """All documents with the size of their sets and their groups of near duplicates."""
    return link_texts(docs)
