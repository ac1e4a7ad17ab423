"""Words of many texts as NumPy arrays, for statistics over whole texts in few passes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000

#: Bytes that separate words: ASCII white space, or everything but ASCII letters, digits and other scripts.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), np.uint64)
    if n:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass
class Block:
    """Texts joined by line feeds, with the place of every word."""

    data: np.ndarray
    text_start: np.ndarray
    word_start: np.ndarray
    word_end: np.ndarray
    word_text: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.text_start)

    def hasher(self):
        """A function giving 64-bit hashes of the byte ranges ``[start, end)``."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * _powers(_BASE, n), out=sums[1:])
        back = _powers(pow(_BASE, -1, 2**64), n + 1)
        return lambda start, end: mix64((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over the bytes of each text."""
        return np.add.reduceat(values, self.text_start, dtype=np.int64) if self.n_texts else np.zeros(0, np.int64)


def block(texts: list[bytes], separator: np.ndarray = SPACE) -> Block:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_start = np.cumsum(sizes) - sizes
    space = separator[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    return Block(data, text_start, start, end, np.searchsorted(text_start, start, side="right") - 1)


def blocks(texts: pd.Series, separator: np.ndarray = SPACE) -> Iterator[Block]:
    """Blocks covering all texts in order; NULL counts as empty."""
    held, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if held and size + len(data) > BLOCK_BYTES:
            yield block(held, separator)
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield block(held, separator)
