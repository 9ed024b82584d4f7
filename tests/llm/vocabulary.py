"""A made-up byte vocabulary, small enough to write in a test."""

from __future__ import annotations

import base64
from pathlib import Path

MERGES = [b"th", b"the", b" t", b" the", b"an", b" a", b" an", b"in", b"ing", b"er", b" s", b"\n\n", b"  "]


def write_ranks(folder: Path) -> str:
    tokens = [bytes([b]) for b in range(256)] + MERGES
    path = folder / "small.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + f" {rank}".encode() for rank, t in enumerate(tokens)))
    return str(path)
