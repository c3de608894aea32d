"""Byte-level BPE encoding of whole texts with the ``tokenizers`` library.

Pre-tokens never cross a boundary between a word and the white space after it, so a text
is cut there and every distinct piece is encoded once per worker. Natural text repeats its
words, which makes this several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import os
import struct

SPACE = "\t-\r \x85\xa0  -     　"
#: Runs of white space, other white space than blank and newline, and the mark that cuts use.
UNUSUAL = ["  ", "\n\n", " \n", "\n ", "\0", *map(chr, [9, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                                      0x2028, 0x2029, 0x202F, 0x205F, 0x3000])]
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class KnownPieces(dict):
    """Ids of pieces as bytes. Frequent pieces come early, so the first ``most`` are kept."""

    def __init__(self, tokenizer, most: int):
        super().__init__({"": b""})
        self.tokenizer, self.most = tokenizer, most

    def __missing__(self, piece: str) -> bytes:
        # A word's closing comma or full stop is a pre-token of its own after a letter.
        if piece[-1] in ",." and piece[-2:-1].isascii() and piece[-2:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1]]
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        code = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < self.most:
            self[piece] = code
        return code


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Special-token strings inside a text count as ordinary text. ``remembered`` bounds the
    pieces kept between texts, and so the memory of a worker.
    """

    def __init__(self, path: str, remembered: int = 800_000):
        import re

        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known = KnownPieces(self.tokenizer, remembered)
        self.piece = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")

    def pieces(self, text: str) -> list[str]:
        """Parts of the text that encode independently of each other."""
        if any(mark in text for mark in UNUSUAL):
            return self.piece.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text has none."""
        known = self.known.__getitem__
        return [b"".join(map(known, self.pieces(t))) if t else b"" for t in texts]


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]
