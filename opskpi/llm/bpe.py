"""Byte-level BPE encoding and decoding as tree reductions.

Encoded texts form a monoid: the ids of two neighbouring pieces of text join
into the ids of the whole text by re-encoding only a window around the seam.
`encode_text` encodes halves recursively and joins them up the tree, so a very
long text never needs one long pass; `decode_ids` concatenates bytes up the
same kind of tree.

A window may end only where the split pattern always starts a new match: after
a letter or digit that is followed by anything else. No alternative of the
pattern spans such a place and none looks behind it, so the ids on either side
cannot change. The window grows until both of its ends are such places.

On a DataFrame, `encode` and `decode` are column expressions. Ids are packed as
little-endian unsigned 32-bit integers in one binary value, the layout token
shards are usually stored in. A null text counts as empty; null ids stay null.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from opskpi.functions.workers import ensure_on_workers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
FIRST_WINDOW = 64
_SEAM = regex.compile(r"(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}])")


@functools.lru_cache(maxsize=4)
def tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding described by the bytes of a `.tiktoken` rank file, without special tokens."""
    ranks = {}
    for line in rank_file.splitlines():
        if line:
            token, rank = line.split()
            ranks[base64.b64decode(token)] = int(rank)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _left_end(text: str, lo: int, mid: int) -> int:
    """The last place before `mid` where a window may start, or `lo`."""
    width = FIRST_WINDOW
    while mid - width > lo:
        places = [m.start() for m in _SEAM.finditer(text, mid - width, mid)]
        places = [p for p in places if mid - width < p < mid]
        if places:
            return places[-1]
        width *= 2
    return lo


def _right_end(text: str, mid: int, hi: int) -> int:
    """The first place after `mid` where a window may end, or `hi`."""
    found = next((m.start() for m in _SEAM.finditer(text, mid, hi) if mid < m.start() < hi), None)
    return hi if found is None else found


def encode_text(text: str, encode: Callable[[str], np.ndarray], leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """Ids of `text`, equal to `encode(text)`, from leaves of at most `leaf_chars` characters."""

    def solve(lo: int, hi: int) -> np.ndarray:
        if hi - lo <= leaf_chars:
            return encode(text[lo:hi])
        mid = (lo + hi) // 2
        left, right = solve(lo, mid), solve(mid, hi)
        start, end = _left_end(text, lo, mid), _right_end(text, mid, hi)
        kept_left = len(left) - len(encode(text[start:mid]))
        seen_right = len(encode(text[mid:end]))
        return np.concatenate([left[:kept_left], encode(text[start:end]), right[seen_right:]])

    return solve(0, len(text))


def decode_ids(ids: np.ndarray, decode: Callable[[list[int]], bytes], leaf_ids: int = LEAF_CHARS) -> bytes:
    """Bytes of `ids`: leaves decoded and concatenated up the tree."""
    if len(ids) <= leaf_ids:
        return decode(ids.tolist())
    mid = len(ids) // 2
    return decode_ids(ids[:mid], decode, leaf_ids) + decode_ids(ids[mid:], decode, leaf_ids)


def text_encoder(rank_file: bytes) -> Callable[[str], np.ndarray]:
    """A function from text to its ids as unsigned 32-bit integers."""
    enc = tokenizer(rank_file)

    def leaf(text: str) -> np.ndarray:
        return np.array(enc.encode_ordinary(text), dtype="<u4")

    return lambda text: encode_text(text, leaf)


class Bpe:
    """Column expressions over one vocabulary, which is sent to each executor once."""

    def __init__(self, spark: SparkSession, rank_path: str):
        ensure_on_workers(spark)
        with open(rank_path, "rb") as f:
            self.rank_file = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Packed ids of a text column."""
        ranks = self.rank_file

        @F.arrow_udf("binary")
        def packed_ids(texts: pa.Array) -> pa.Array:
            encode = text_encoder(ranks.value)
            return pa.array([encode(t.as_py() or "").tobytes() for t in texts], pa.binary())

        return packed_ids(text)

    def decode(self, packed: Column) -> Column:
        """Bytes that packed ids stand for."""
        ranks = self.rank_file

        @F.arrow_udf("binary")
        def decoded(values: pa.Array) -> pa.Array:
            decode = tokenizer(ranks.value).decode_bytes
            rows = (v.as_py() for v in values)
            return pa.array([None if b is None else decode_ids(np.frombuffer(b, "<u4"), decode) for b in rows], pa.binary())

        return decoded(packed)


def n_tokens(packed: Column) -> Column:
    """Number of ids in a packed value."""
    return (F.octet_length(packed) / 4).cast("long")
