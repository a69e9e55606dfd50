"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A pair of neighbouring bytes that occurs inside no vocabulary token can never
be merged, so every encoding has a token boundary there.  Texts are cut at
such places into fragments of bounded size, each fragment is encoded on its
own, and the token ids are concatenated: the result equals encoding the whole
text, while no merge table or word buffer grows with the length of a text.
"""

from __future__ import annotations

import json
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa

from recordflow.llm.texts import by_text
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FRAGMENT_BYTES = 4096
#: White space as the split pattern understands it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_BLANK = re.compile(f"[{BLANK}]{{{FRAGMENT_BYTES},}}")


def byte_of_char() -> dict[str, int]:
    """The printable stand-in character of each byte in a byte-level vocabulary, reversed."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def packed(path: str) -> bytes:
    """The tokenizer file at ``path``, compressed so that it can travel with the tasks."""
    return zlib.compress(Path(path).read_bytes())


class ByteBpe:
    """Encoder and decoder for a byte-level BPE ``tokenizer.json``."""

    def __init__(self, packed_file: bytes, fragment_bytes: int = FRAGMENT_BYTES):
        import tiktoken

        spec = json.loads(zlib.decompress(packed_file))
        byte = byte_of_char()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.fragment_bytes = fragment_bytes
        self._special = tuple(added)
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added
        )
        self._blank = tiktoken.Encoding("blank", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self._bytes = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self._cut = self._certain_cuts([*ranks, *(t.encode() for t in added)])

    @staticmethod
    def _certain_cuts(tokens) -> np.ndarray:
        """For each pair of bytes: may a text be cut between them without changing its encoding?

        True for pairs inside no token, where the first byte is visible ASCII
        and the second is ASCII too.  Apostrophes and cuts after white space
        are left out, because the split pattern looks across those.
        """
        inside = np.zeros((256, 256), bool)
        for token in tokens:
            b = np.frombuffer(token, np.uint8)
            inside[b[:-1], b[1:]] = True
        cut = ~inside
        visible = np.zeros(256, bool)
        visible[0x21:0x7F] = True
        visible[ord("'")] = False
        after = visible.copy()
        after[[0x20, 0x09, 0x0A, 0x0D]] = True
        return cut & visible[:, None] & after[None, :]

    def fragments(self, text: str) -> list[str]:
        """``text`` cut at certain boundaries into pieces of about ``fragment_bytes`` or the next boundary."""
        data = text.encode()
        if len(data) <= self.fragment_bytes:
            return [text]
        b = np.frombuffer(data, np.uint8)
        cuts = np.flatnonzero(self._cut[b[:-1], b[1:]]) + 1
        chosen = np.unique(np.searchsorted(cuts, np.arange(self.fragment_bytes, len(b), self.fragment_bytes)))
        bounds = [0, *cuts[chosen[chosen < len(cuts)]].tolist(), len(b)]
        return [data[a:z].decode() for a, z in zip(bounds, bounds[1:])]

    def _encoded(self, fragment: str):
        """Token ids of a fragment, in parts.

        The split pattern looks ahead from every character of a run of white
        space, which long runs do not bear.  It makes a run one piece, up to its
        last character if text follows; long runs are therefore cut out by that rule.
        """
        at = 0
        for run in _LONG_BLANK.finditer(fragment) if len(fragment) > FRAGMENT_BYTES else ():
            end = run.end()
            if end < len(fragment) and not fragment.startswith(self._special, end):
                end -= 1
            yield self._encoding.encode_to_numpy(fragment[at : run.start()], allowed_special="all", disallowed_special=())
            yield np.array(self._blank.encode_ordinary(fragment[run.start() : end]), "<u4")
            at = end
        yield self._encoding.encode_to_numpy(fragment[at:], allowed_special="all", disallowed_special=())

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = [ids for f in self.fragments(text) for ids in self._encoded(f)]
        return np.concatenate(parts).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of token ids packed as by :meth:`encode`; bytes that form no character become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encoder(path: str, fragment_bytes: int = FRAGMENT_BYTES):
    """Column function: a text column to its token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids (an empty value).  Special-token strings
    in a text become their ids, as the tokenizer file declares them.
    """
    file = packed(path)

    def start():
        bpe = ByteBpe(file, fragment_bytes)
        return lambda texts: pa.array([bpe.encode(t) if t else b"" for t in texts], pa.binary())

    return by_text(start, "binary")


def decoder(path: str):
    """Column function: packed token ids back to text; null gives the empty text."""
    file = packed(path)

    def start():
        bpe = ByteBpe(file)
        return lambda ids: pa.array([bpe.decode(i) if i else "" for i in ids], pa.string())

    return by_text(start, "string")
