"""How far the sources of a language differ in the words they use.

Terms are runs of ASCII letters and of all characters beyond ASCII, with A-Z in lower case. A
language keeps the terms that enough of its documents hold. A group is one source within one
language. Its share of a kept term is smoothed, so that every kept term has one, and stated in
whole billionths; all arithmetic is exact. Two groups diverge by the sum over all kept terms of
the difference between their shares.

All pairs of groups over all terms form a cube. It is cut along its three sides into cells
of (block of groups, block of groups, block of terms). A group's slice of a term block goes to
every cell that needs it, a cell compares its groups on its own terms, and the sums of the
cells are added along the terms. So neither a large source nor a wide vocabulary meets in one task.

Null text, language and source count as empty. Repeated rows of a document count as documents of
their own. A group without terms has the share that smoothing gives. A language without kept
terms has divergence 0 between its groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seawake.llm.tables import written

#: Byte table that lower-cases A-Z and turns other ASCII than letters into blanks.
LETTERS = bytes((b + 32 if 65 <= b <= 90 else b) if b > 127 or chr(b).isalpha() else 32 for b in range(256))
SMOOTHING = 5
PARTS_PER = 1_000_000_000


def term_counts(docs: DataFrame, lang_col: str, source_col: str, text_col: str, held: int = 1_000_000) -> DataFrame:
    """Per language, source and term its occurrences ``n`` and the documents ``docs`` that hold it.

    Tasks add up what they meet and send it on after every ``held`` distinct entries.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def found() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in occurrences.items():
                holding = documents[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own), pa.string()), pa.array([source] * len(own), pa.string()),
                     pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(list(own.values()), pa.int64()),
                     pa.array([holding[term] for term in own], pa.int64())], ["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.encode().translate(LETTERS).split()
                occurrences[lang, source].update(words)
                documents[lang, source].update(set(words))
            if sum(map(len, occurrences.values())) > held:
                yield from found()
        yield from found()

    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
             for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    # One shuffle by language and term serves the sums per source and those over all sources.
    return (docs.select(*texts).mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
            .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """The counts of terms that ``least_docs`` documents of the language hold, with ``lang_n`` over all its sources."""
    everywhere = Window.partitionBy("lang", "term")
    return (counts.withColumn("lang_n", F.sum("n").over(everywhere)).withColumn("lang_docs", F.sum("docs").over(everywhere))
            .where(F.col("lang_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n"))


def share(count: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of a term, from 1 billionth up; decimals keep the product exact."""
    return F.expr(f"1 + ({count} + {SMOOTHING}BD) * {PARTS_PER}BD div ({total} + {SMOOTHING}BD * {terms})")


def groups_of(docs: DataFrame, kept: DataFrame, lang_col: str, source_col: str, side: int) -> DataFrame:
    """Every (lang, source) with its block of groups, kept occurrences, terms of its language and ``rare``, the share of an absent term."""
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (docs.select(*names).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / side).alias("blocks"))
    return (groups.join(sizes, "lang")
            .withColumn("block", F.expr("pmod(xxhash64(source), blocks)"))
            .withColumn("rare", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(0)))


def compare_cell(cell: pa.Table) -> pa.Table:
    """Partial divergences of the groups of two blocks over one block of terms.

    A row holds a share of a group, or only its ``rare`` share where ``term`` is null. Each pair's
    ``seen`` counts the terms compared here, so that the terms held by neither block can be added later.
    """
    names, terms = cell["source"].combine_chunks().dictionary_encode(), cell["term"].combine_chunks().dictionary_encode()
    group, held = names.indices.to_numpy(), cell["term"].is_valid().to_numpy()
    rare, block = np.zeros(len(names.dictionary), np.int64), np.zeros(len(names.dictionary), np.int64)
    rare[group], block[group] = cell["rare"].to_numpy(), cell["block"].to_numpy()
    shares = np.repeat(rare[:, None], len(terms.dictionary), 1)
    shares[group[held], terms.indices.drop_null().to_numpy()] = cell["share"].to_numpy()[held]
    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    rows, columns = np.flatnonzero(block == low), np.flatnonzero(block == high)
    apart = [np.abs(shares[columns] - shares[row]).sum(1) for row in rows]
    left, right = np.repeat(rows, len(columns)), np.tile(columns, len(rows))
    apart, rest = np.concatenate([np.zeros(0, np.int64), *apart]), np.abs(rare[left] - rare[right])
    pairs = left < right if low == high else left >= 0
    found = pa.table({"source": names.dictionary.take(pa.array(left[pairs])), "other": names.dictionary.take(pa.array(right[pairs])),
                      "apart": apart[pairs], "seen": np.full(pairs.sum(), len(terms.dictionary)), "rest": rest[pairs]})
    return found.add_column(0, "lang", pa.array([cell["lang"][0].as_py()] * len(found), pa.string()))


def divergences(kept: DataFrame, groups: DataFrame, cell_terms: int) -> DataFrame:
    """For each pair of a language's groups, ``source`` before ``other``, the sums of its cells."""
    blocks = F.expr(f"ceil(terms / {cell_terms}D)")
    slices = (kept.join(groups, ["lang", "source"])
              .select("lang", "source", "block", "blocks", "rare", "term", share("n", "total", "terms").alias("share"),
                      F.pmod(F.xxhash64("term"), F.greatest(blocks, F.lit(1))).alias("term_block")))
    # Each group takes part in every block of terms, also where it holds none of them.
    presence = groups.select("lang", "source", "block", "blocks", "rare", F.lit(None).cast("string").alias("term"),
                             F.lit(None).cast("long").alias("share"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(1)) - 1)).alias("term_block"))
    # A block meets each block, itself included, once: as the lower or the higher of the two.
    cells = (slices.unionByName(presence)
             .withColumn("mate", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .withColumn("low", F.least("block", "mate")).withColumn("high", F.greatest("block", "mate")))
    partial = (cells.select("lang", "low", "high", "term_block", "block", "source", "rare", "term", "share")
               .groupBy("lang", "low", "high", "term_block")
               .applyInArrow(compare_cell, "lang string, source string, other string, apart bigint, seen bigint, rest bigint"))
    return (partial.groupBy("lang", F.least("source", "other").alias("source"), F.greatest("source", "other").alias("other"))
            .agg(F.sum("apart").alias("apart"), F.sum("seen").alias("seen"), F.first("rest").alias("rest")))


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  least_docs: int = 30, most_terms: int = 50, side: int = 64, cell_terms: int = 8192) -> DataFrame:
    """For each group its divergence from every other source, and the terms it uses more than its language.

    Rows of part ``pair`` name another source and the divergence from it. Rows of part ``term``
    name one of the ``most_terms`` terms whose share exceeds that in the whole language by most,
    and by how much. ``rank`` counts from 1 for each group and part, greatest value first.
    Blocks hold about ``side`` groups and ``cell_terms`` terms.
    """
    kept = written(kept_terms(term_counts(docs, lang_col, source_col, text_col), least_docs), "terms")
    groups = written(groups_of(docs, kept, lang_col, source_col, side), "groups")
    unseen = F.col("terms") - F.col("seen")
    both_ways = F.explode(F.expr("array(struct(source, other AS item), struct(other AS source, source AS item))")).alias("pair")
    pairs = (divergences(kept, groups, cell_terms).join(groups.select("lang", "terms").distinct(), "lang")
             .select("lang", both_ways, (F.col("apart") + unseen * F.col("rest")).alias("value"))
             .select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value"))
    above = (kept.join(groups, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (share("n", "total", "terms") - share("lang_n", "lang_total", "terms")).alias("value"))
             .where("value > 0"))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(best_first))
            .unionByName(above.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most_terms)))
