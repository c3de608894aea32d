"""Byte-level BPE encoding and decoding, with merges found by a segment tree.

The leaves of a piece's tree hold the rank of each pair of neighbouring symbols, and every
inner node the lowest rank below it. So the root names the leftmost pair of the lowest rank.
Merging it changes three leaves and the nodes above them, and the piece is done when the root
holds no rank. Short pieces of many texts take these steps together in NumPy arrays; a long
piece has a tree of its own.

Ids are packed as little-endian unsigned 32-bit integers. Null and empty texts have no ids.
The string of a special token inside a text becomes that token, as the ``tokenizers`` library
does unless told otherwise. Decoding leaves out ids that the vocabulary lacks and puts U+FFFD
for bytes that are not UTF-8.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.llm.tokens import tokenizer_path

#: Stands above every rank: no such pair.
NONE = 1 << 40
#: The split pattern of this kind of vocabulary.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space, as the inside of a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else one from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class PairMerges:
    """The merges of a vocabulary, applied to pieces given as bytes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.byte_ids = np.array([vocabulary[letter] for letter in byte_letters()], np.int64)
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges] + [np.iinfo(np.int64).max], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.rank_of = dict(zip(pairs[:-1].tolist(), range(len(merges))))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; an unused place holds symbol -1 and has none."""
        pair = (left << 32) | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def encode(self, pieces: list[bytes], long: int = 512) -> dict[bytes, bytes]:
        """Packed ids of each piece. Trees have one width for all pieces of about the same length."""
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            by_width.setdefault(1 << len(piece).bit_length(), []).append(piece)
        found = {}
        for width, alike in by_width.items():
            if width > long:
                found.update((piece, self.merge_long(piece)) for piece in alike)
                continue
            step = max(1, (1 << 17) // width)
            for first in range(0, len(alike), step):
                some = alike[first:first + step]
                found.update(zip(some, self.merge_together(some, width)))
        return found

    def merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge pieces shorter than ``width``, a power of two, one pair of each at a time."""
        rows, places = len(pieces), np.arange(width)
        used = places < np.fromiter(map(len, pieces), np.int64, rows)[:, None]
        ids = np.full((rows, width), -1)
        ids[used] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        before, after = (np.tile((places + step) % width, rows) for step in (-1, 1))
        tree = np.empty((rows, 2 * width), np.int64)
        tree[:, width:] = self.rank(ids, np.roll(ids, -1, 1)) * width + places
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        flat, nodes = ids.reshape(-1), tree.reshape(-1)
        row = np.arange(rows)
        while True:
            best = nodes[row * 2 * width + 1]
            open_ = best < NONE
            row, best = row[open_], best[open_]
            if not len(row):
                break
            first, rank, at = row * width, best // width, best % width
            gone = after[first + at]
            ahead, behind = before[first + at], after[first + gone]
            merged = self.merged[rank]
            flat[first + at], flat[first + gone] = merged, -1
            after[first + at], before[first + behind] = behind, at
            changed = np.concatenate([ahead, at, gone])
            fresh = np.concatenate([self.rank(flat[first + ahead], merged), self.rank(merged, flat[first + behind]),
                                    np.full(len(row), NONE)])
            top, node = np.tile(row * 2 * width, 3), changed + width
            nodes[top + node] = fresh * width + changed
            for _ in range(width.bit_length() - 1):
                node >>= 1
                below = top + 2 * node
                nodes[top + node] = np.minimum(nodes[below], nodes[below + 1])
        kept = ids >= 0
        ends = 4 * np.cumsum(kept.sum(1))
        packed = ids[kept].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece."""
        size, width = len(piece), 1 << len(piece).bit_length()
        ids = [*self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), *[-1] * (width - size)]
        before, after = [width - 1, *range(width - 1)], [*range(1, width), 0]
        tree = [NONE * width] * (2 * width)

        def leaf(at: int) -> None:
            """Set the leaf of a place and the nodes above it, up to the first that stays."""
            left, right = ids[at], ids[after[at]]
            low = self.rank_of.get(left << 32 | right, NONE) * width + at if left >= 0 <= right else NONE * width
            node = at + width
            while node and tree[node] != low:
                tree[node] = low
                low = min(low, tree[node ^ 1])
                node >>= 1

        for at in range(size):
            leaf(at)
        while tree[1] < NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            ids[at], ids[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            before[after[at]] = at
            for place in (gone, at, before[at]):
                leaf(place)
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


class TextCodec:
    """Encodes and decodes texts with a vocabulary file; ``remembered`` bounds the pieces kept between texts."""

    def __init__(self, path: str, remembered: int = 1_000_000):
        import regex

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        self.merges = PairMerges(vocabulary, [pair if isinstance(pair, list) else pair.split(" ") for pair in merges])
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in stored["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pre_token = regex.compile(PRE_TOKENS)
        #: Pre-tokens never cross the places where this cuts.
        self.part = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
        byte_of = {ord(letter): b for b, letter in enumerate(byte_letters())}
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in stored["added_tokens"])]))
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(token.translate(byte_of).encode("latin-1"))
        for token in stored["added_tokens"]:
            self.bytes_of[token["id"]] = token["content"].encode()
        self.remembered, self.known = remembered, dict(self.special)

    def parts(self, text: str | None) -> list[str]:
        """Parts of a text that encode apart from each other; special tokens are parts of their own."""
        if not text:
            return []
        if not self.special or not self.special_text.search(text):
            return self.part.findall(text)
        return [part for i, between in enumerate(self.special_text.split(text))
                for part in ([between] if i % 2 else self.part.findall(between))]

    def learn(self, parts: set[str]) -> None:
        """Encode parts not met before."""
        pre_tokens = {part: [t.encode() for t in self.pre_token.findall(part)] for part in parts}
        found = self.merges.encode(list(set(chain.from_iterable(pre_tokens.values()))))
        self.known.update((part, b"".join([found[t] for t in tokens])) for part, tokens in pre_tokens.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.known) > self.remembered:
            self.known = dict(self.special)
        parts = [self.parts(text) for text in texts]
        self.learn(set().union(*parts) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids."""
        values = np.frombuffer(ids or b"", "<u4")
        known = values[values < len(self.bytes_of)].tolist()
        return b"".join(map(self.bytes_of.__getitem__, known)).decode("utf-8", "replace")


_CODECS: dict[str, TextCodec] = {}


def codec(path: str) -> TextCodec:
    """The worker's codec for a vocabulary file, loaded once."""
    if path not in _CODECS:
        _CODECS[path] = TextCodec(path)
    return _CODECS[path]


def encoded(text: Column, path: str) -> Column:
    """Packed token ids of a text column."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(path)
        return pa.array(chain.from_iterable(own.encode(texts[at:at + 500].to_pylist()) for at in range(0, len(texts), 500)),
                        pa.binary())

    return encode(text.cast("string"))


def decoded(ids: Column, path: str) -> Column:
    """The texts of a column of packed token ids."""
    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array((codec(path).decode(own.as_py()) for own in packed), pa.string())

    return decode(ids)


def encoding_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document the number and SHA-256 of its ids, and the SHA-256 of the text decoded from them."""
    path = tokenizer_path(folder)
    ids = docs.select("doc_id", encoded(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.encode(decoded(F.col("ids"), path), "UTF-8"), 256).alias("decoded_sha256"))
