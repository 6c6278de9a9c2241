"""Token ids of whole texts under a byte-level BPE vocabulary.

Most words of a corpus come back again and again.  Texts are cut where a single
space or line feed stands between two other characters; no token reaches over
such a place, so every distinct piece of text is encoded once for each task and
its ids are copied to all places where it stands.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import tiktoken

from amity.llm.words import WORD_BREAKS, SpanHashes, text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 2 << 20
MOST_KNOWN = 400_000    # pieces remembered by a task; beyond it the memory starts anew

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WORD_BREAKS)] = True


def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoding described by a ``tokenizers`` JSON file with a byte-level BPE model."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes blocks of texts and remembers the pieces it has met.

    Strings such as <|endoftext|> get their special ids, or with ``special=False`` those of ordinary text.
    """

    def __init__(self, tokenizer_file: str, special: bool = True):
        self.encoding = load_encoding(tokenizer_file)
        self.allowed = self.encoding.special_tokens_set if special else set()
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (unsigned 32-bit) of all texts, one after another, and where each text's begin."""
        data, at = text_bytes(texts)
        space = np.ones(len(data) + 2, bool)
        space[1:-1] = _IS_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = ~space[:-2] & ~space[2:] & ((data == 32) | (data == 10))
        cut[at] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        keys, first, which = np.unique(SpanHashes(data)(start, end), return_index=True, return_inverse=True)
        if len(self.known) > MOST_KNOWN:
            self.known = {}
        raw, known, found = data.tobytes(), self.known, []
        for key, a, b in zip(keys.tolist(), start[first].tolist(), end[first].tolist()):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = array("I", self.encoding.encode(raw[a:b].decode(), allowed_special=self.allowed, disallowed_special=())).tobytes()
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool = np.frombuffer(b"".join(found), np.uint32)
        before = np.cumsum(sizes) - sizes
        taken = sizes[which]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = pool[np.repeat(before[which] - ends[:-1], taken) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(start, at)]
