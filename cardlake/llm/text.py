"""Vectorised word and line hashing over blocks of whole texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

BLOCK_CHARS = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base (or of its inverse) modulo 2**64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, BLOCK_CHARS + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


@dataclass
class Block:
    """Some whole texts, each followed by one line feed, as one array of code points."""

    codes: np.ndarray
    starts: np.ndarray
    """Where each text starts; one more entry holds the end of the block."""

    @cached_property
    def in_word(self) -> np.ndarray:
        c = self.codes
        return ~((c == 32) | ((c >= 9) & (c <= 13)))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end (exclusive) of every word, a run without ASCII white space."""
        edges = np.flatnonzero(np.diff(self.in_word.view(np.int8), prepend=0))
        return edges[::2], edges[1::2]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many true positions each text has."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.starts])

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each of the ascending positions lies in."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(np.searchsorted(positions, self.starts)))

    @cached_property
    def _prefix(self) -> np.ndarray:
        c = self.codes.astype(np.uint64) + np.uint64(1)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(c * _power("up", len(c)), dtype=np.uint64)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal spans get equal hashes in every process."""
        return scramble((self._prefix[ends] - self._prefix[starts]) * _power("down", len(self._prefix))[starts])

    def windows(self, width: int) -> np.ndarray:
        """A 64-bit hash of every run of ``width`` characters, by where it starts."""
        p = self._prefix
        return (p[width:] - p[:-width]) * _power("down", len(p))[: max(len(p) - width, 0)] * _MIX


def blocks(texts: Sequence[str | None], most: int = BLOCK_CHARS) -> Iterator[Block]:
    """All texts in order, in blocks of about ``most`` characters; a longer text is a block alone."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > most:
            yield _block(part)
            part, size = [], 0
        part.append(text)
        size += len(text) + 1
    if part:
        yield _block(part)


def _block(part: list[str]) -> Block:
    joined = ("\n".join(part) + "\n").encode("utf-32-le")
    return Block(np.frombuffer(joined, np.uint32), np.cumsum([0] + [len(t) + 1 for t in part]))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether an equal one came earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later
