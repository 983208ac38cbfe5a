"""Texts as arrays of code points, in pieces of bounded size, for NumPy work inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

#: Characters in a piece: few enough that its arrays stay in a processor's cache.
PIECE = 30_000
_SPACE = re.compile(r"[ \t-\r]")
_MIX1, _MIX2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_PLACES = 1024
#: One odd multiplier for each place of a character in its word.
_PLACE = np.random.default_rng(11).integers(0, 2**63, _PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * _MIX1
    x = (x ^ (x >> np.uint64(33))) * _MIX2
    return x ^ (x >> np.uint64(33))


def cuts(text: str, size: int) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only where white space stands."""
    at = 0
    while len(text) - at > size:
        end = max(text.rfind(" ", at, at + size), text.rfind("\n", at, at + size))
        if end <= at:
            found = _SPACE.search(text, at + size)
            end = found.start() if found else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def pieces(texts: Iterable[str | None], size: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of many texts, about ``size`` at a time.

    Yields (codes, starts, owners): each piece begins at its start, follows a
    line break and ends with one; owners give the index of its text. A text
    longer than ``size`` has several pieces, in order.
    """
    held: list[str] = []
    owners: list[int] = []
    total = 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(("\n" + "\n".join(held) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([1, *(len(p) + 1 for p in held[:-1])])
        return codes, starts, np.array(owners)

    for i, text in enumerate(texts):
        for piece in cuts(text or "", size):
            held.append(piece)
            owners.append(i)
            total += len(piece) + 1
            if total >= size:
                yield block()
                held, owners, total = [], [], 0
    if held:
        yield block()


def word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, 64-bit hash) of every word: a run without space, tab or line breaks."""
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edge = np.flatnonzero(np.diff(space.astype(np.int8)))
    starts, ends = edge[0::2] + 1, edge[1::2] + 1
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(codes)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)]))
    parts = mix(codes.astype(np.uint64) + ((place >> 10) << 32).astype(np.uint64)) * _PLACE[place & (_PLACES - 1)]
    parts[space] = 0
    return starts, mix(np.add.reduceat(parts, starts) + (ends - starts).astype(np.uint64))
