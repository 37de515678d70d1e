"""Spark SQL's ``hash`` of one string (32-bit Murmur3, seed 42), in Python,
so reference SQL run by DuckDB can reproduce provider keys."""

from __future__ import annotations

C1, C2, MASK = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k1(k1: int) -> int:
    return (_rotl((k1 * C1) & MASK, 15) * C2) & MASK


def _mix_h1(h1: int, k1: int) -> int:
    return (_rotl(h1 ^ k1, 13) * 5 + 0xE6546B64) & MASK


def _fmix(h1: int, length: int) -> int:
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & MASK
    return h1 ^ (h1 >> 16)


def spark_hash(text: str | None, seed: int = 42) -> int:
    """Spark's hash of a string column value; null hashes to the seed."""
    if text is None:
        return seed
    data = text.encode("utf-8")
    aligned = len(data) - len(data) % 4
    h1 = seed
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[aligned:]:
        h1 = _mix_h1(h1, _mix_k1((b - 256 if b > 127 else b) & MASK))
    h1 = _fmix(h1, len(data))
    return h1 - (1 << 32) if h1 & 0x80000000 else h1
