"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array

#: How the vocabulary's texts are split before merging, in two parts.  The
#: look-ahead only matters where white space is repeated; without it the split
#: takes about half the time.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
REPEATED_SPACE = r"\s+(?!\S)|\s+"
SINGLE_SPACE = r"\s+"
RANKS = "byte_bpe_50k.tiktoken"


class Encoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers."""

    def __init__(self, folder: str, name: str = RANKS) -> None:
        import tiktoken

        with open(os.path.join(folder, name), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._any, self._single = (
            tiktoken.Encoding(name, pat_str=PIECES + space, mergeable_ranks=ranks, special_tokens={})
            for space in (REPEATED_SPACE, SINGLE_SPACE))
        self._repeated = re.compile(r"\s\s").search

    def encode(self, text: str | None) -> bytes:
        """The text's ids; null and empty texts have none."""
        if not text:
            return b""
        last = self._any if self._repeated(text) or text[-1].isspace() else self._single
        return array("I", last.encode_ordinary(text)).tobytes()


_ENCODERS: dict[tuple[str, str], Encoder] = {}


def encoder(folder: str, name: str = RANKS) -> Encoder:
    """One encoder per worker process; loading the vocabulary takes half a second."""
    if (folder, name) not in _ENCODERS:
        _ENCODERS[folder, name] = Encoder(folder, name)
    return _ENCODERS[folder, name]
