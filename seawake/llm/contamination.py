"""Benchmark decontamination with one Aho-Corasick automaton over test questions and answers.

Texts are lower-cased in A-Z and cut into words: runs of ASCII letters and digits and of
all characters beyond ASCII. A window is ``width`` consecutive words of a benchmark item; an
item of fewer words, but not none, is one window. The automaton holds every window and reads
each document once; its matches are mapped back to words and to places in the original text.

Null and wordless texts hold nothing and match nothing. Items that repeat an id count once.
Items without an id still mark words but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.tables import written

#: Byte table that lower-cases A-Z and turns ASCII other than letters and digits into blanks.
PLAIN = bytes((b + 32 if 65 <= b <= 90 else b) if b > 127 or chr(b).isalnum() else 32 for b in range(256))

RESULT = ("n_words bigint, hit_words array<int>, items array<string>, "
          "spans array<struct<start: int, end: int>>")


def _windows(text: str, width: int) -> set[str]:
    words = text.encode().translate(PLAIN).split()
    return {(b" " + b" ".join(words[i:i + width]) + b" ").decode("latin-1")
            for i in range(max(1, len(words) - width + 1))} if words else set()


def _automaton(items: list[tuple[str | None, str]], width: int):
    import ahocorasick

    owners: dict[str, set[str]] = {}
    for item, text in items:
        for window in _windows(text, width):
            owners.setdefault(window, set()).update([item] if item is not None else [])
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window, (window.count(" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def _scan(text: str | None, automaton, known: list[int], named: list[str]) -> tuple[int, list[int], list[str], list[dict]]:
    """Words, indexes of hit words, items found, and places of hit runs as code points.

    ``known`` and ``named`` are the hit words and items of earlier scans, which count too.
    """
    plain = (text or "").encode().translate(PLAIN)
    words = plain.split()
    if not words or not len(automaton) and not known:
        return len(words), [], [], []
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    found = list(automaton.iter(line)) if len(automaton) else []
    if not found and not known:
        return len(words), [], [], []
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in found])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, last - np.array([n for _, (n, _) in found], np.int64), 1)
    np.add.at(edges, last, -1)
    hit = np.union1d(np.flatnonzero(np.cumsum(edges[:-1]) > 0), np.array(known, np.int64))
    # Bytes to words, and bytes to code points: UTF-8 continuation bytes start none.
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], np.frombuffer(plain, np.uint8) != 32, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    spans = [{"start": int(points[starts[r[0]]]), "end": int(points[ends[r[-1]]])} for r in runs]
    return len(words), hit.tolist(), sorted(set(named).union(*(ids for _, (_, ids) in found))), spans


def scan_for_items(docs: DataFrame, items: list[tuple[str | None, str]], id_col: str = "doc_id",
                   text_col: str = "text", width: int = 10, again: bool = False, keep_text: bool = False) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hit_words``, ``items`` and ``spans``.

    With ``again``, documents come from an earlier scan that kept their text, and its hits count too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(items)
    earlier = ["hit_words", "items"] if again else []
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"), *earlier)
    kind = slim.schema[0].dataType.simpleString()
    names = ["n_words", "hit_words", "items", "spans"]
    types = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()),
             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value, width)
        for batch in batches:
            before = zip(*(batch.column(i).to_pylist() for i in (2, 3))) if again else repeat(([], []))
            rows = [_scan(text.as_py(), automaton, *held) for text, held in zip(batch.column(1), before)]
            columns = [pa.array([r[i] for r in rows], types[i]) for i in range(4)]
            text = {"__text": batch.column(1)} if keep_text else {}
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *text.values()], [id_col, *names, *text])

    return slim.mapInArrow(scan, f"`{id_col}` {kind}, {RESULT}" + (", __text string" if keep_text else ""))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", width: int = 10,
                       automaton_chars: int = 50_000_000) -> DataFrame:
    """Scan every document for every benchmark item.

    An automaton holds about ``automaton_chars`` characters of items. A larger benchmark is
    split by hash into several automata. Each has its own pass, which adds to the hits of the
    passes before it, so every document keeps its own row.
    """
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words"))
             .where(F.length("words") > 0))
    size = items.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = 1 + size // automaton_chars
    for part in range(parts):
        own = items.where(F.pmod(F.hash("item", "words"), F.lit(parts)) == part).collect()
        more = part < parts - 1
        docs = scan_for_items(docs, [tuple(r) for r in own], id_col, "__text" if part else text_col, width, part > 0, more)
        if more:
            docs = written(docs, "item-hits")
    return docs


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found with their digest, and the verdict."""
    found = find_contamination(docs, benchmark)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"), "spans")
