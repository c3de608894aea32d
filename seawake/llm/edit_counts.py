"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of about ``LEAF`` characters, at places where pre-tokens end
whatever stands further away. A segment tree over the leaves holds their token counts and
sums. An edit re-encodes only the leaves that it touches and those whose boundary it could
have moved, and then updates the sums above them.

An edit replaces the characters from ``start`` to ``end`` of the original text. Edits of one
text must not overlap; those with a null field, or outside the text, change nothing. Null
texts count 0 tokens and take no edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.privacy import find_places
from seawake.llm.tokens import SPACE, encoder, tokenizer_path

LEAF = 256
#: A blank between two words: what stands further away cannot join or part the pre-tokens.
BOUNDARY = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")


class CountTree:
    """Token counts of a text's leaves, with their sums in a binary tree."""

    def __init__(self, text: str, tokens):
        self.tokens, self.text, self.encoded = tokens, text, 0
        starts = [0]
        while found := BOUNDARY.search(text, starts[-1] + LEAF):
            starts.append(found.start())
        self.starts, self.leaves = starts, 1 << (len(starts) - 1).bit_length()
        self.sums = np.zeros(2 * self.leaves, np.int64)
        parts = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
        self.sums[self.leaves:self.leaves + len(parts)] = [len(c) // 4 for c in tokens.encode(parts)]
        for node in range(self.leaves - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _set(self, leaf: int, count: int) -> None:
        node = self.leaves + leaf
        change = count - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply edits in original places; leaves that edits join are encoded together."""
        bounds = np.array([*self.starts, len(self.text)])
        groups: list[list] = []
        for start, end, new in sorted(edits):
            # A boundary stays where it is while the characters beside it are untouched.
            first = max(0, int(np.searchsorted(bounds[:-1], start - 1, side="left")) - 1)
            last = min(len(self.starts), int(np.searchsorted(bounds, end + 1, side="right")))
            if groups and first < groups[-1][1]:
                groups[-1][1] = max(last, groups[-1][1])
                groups[-1][2].append((start, end, new))
            else:
                groups.append([first, last, [(start, end, new)]])
        for first, last, own in groups:
            at, parts = int(bounds[first]), []
            for start, end, new in own:
                parts += [self.text[at:start], new]
                at = end
            changed = "".join(parts) + self.text[at:bounds[last]]
            self.encoded += len(changed)
            self._set(first, len(self.tokens.encode([changed])[0]) // 4)
            for leaf in range(first + 1, last):
                self._set(leaf, 0)


def count_after_edits(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      edits_col: str = "edits") -> DataFrame:
    """Tokens before and after each document's edits, and how many characters were encoded again.

    ``edits_col`` is an array of structs with ``start``, ``end`` and ``replacement``.
    """
    fields = F.transform(edits_col, lambda e: F.struct(e["start"].cast("int").alias("start"), e["end"].cast("int").alias("end"),
                                                       e["replacement"].cast("string").alias("new")))
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("content"), fields.alias("changes"))
    kind = slim.schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in batches:
            rows = []
            for text, changes in zip(batch.column(1), batch.column(2)):
                tree = CountTree(text.as_py() or "", tokens)
                before = tree.total
                usable = [(e["start"], e["end"], e["new"]) for e in changes.as_py() or [] if e and None not in e.values()
                          and 0 <= e["start"] <= e["end"] <= len(tree.text)] if text.is_valid else []
                tree.edit(usable)
                rows.append((len(tree.text), before, tree.total, tree.encoded))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             [id_col, "n_chars", "tokens_before", "tokens_after", "chars_encoded_again"])

    return slim.mapInArrow(count, f"`{id_col}` {kind}, n_chars bigint, tokens_before bigint, tokens_after bigint, "
                                  "chars_encoded_again bigint")


def counts_after_masking(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Token counts of all documents before and after their emails and IP addresses are masked.

    An address inside an email is part of it.
    """
    kinds = ["email", "ip"]
    found = find_places(docs, kinds)
    field = lambda place, i: F.split(place, ":")[i]
    places = {k: F.transform(F.filter(F.split(k, ","), lambda p: p != ""), lambda p: F.struct(
        field(p, 1).cast("int").alias("start"), field(p, 2).cast("int").alias("end"),
        F.concat(F.lit("["), F.upper(field(p, 0)), F.lit("]")).alias("replacement"))) for k in kinds}
    found = found.withColumns(places)
    apart = F.filter("ip", lambda i: ~F.exists("email", lambda e: (i["start"] < e["end"]) & (e["start"] < i["end"])))
    return count_after_edits(found.withColumn("edits", F.concat("email", apart)), tokenizer_path(folder))
