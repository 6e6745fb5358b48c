"""EIP-55 checksum case for addresses, vectorized over Arrow batches.

EIP-55 upper-cases each letter of the hex address whose matching nibble of
Keccak-256(lower-case hex text) is 8 or more.  Keccak-256 here is the
original Keccak padding (0x01 ... 0x80), not SHA3-256.  The permutation runs
in NumPy on all addresses of a batch at once; each batch first drops repeated
addresses, so a pair's many rows cost one hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column
from pyspark.sql.types import StringType

# Keccak-f[1600] round constants (FIPS 202, iota step).
_RC = np.array([
    0x0000000000000001, 0x0000000000008082, 0x800000000000808A, 0x8000000080008000,
    0x000000000000808B, 0x0000000080000001, 0x8000000080008081, 0x8000000000008009,
    0x000000000000008A, 0x0000000000000088, 0x0000000080008009, 0x000000008000000A,
    0x000000008000808B, 0x800000000000008B, 0x8000000000008089, 0x8000000000008003,
    0x8000000000008002, 0x8000000000000080, 0x000000000000800A, 0x800000008000000A,
    0x8000000080008081, 0x8000000000008080, 0x0000000080000001, 0x8000000080008008,
], dtype=np.uint64)

# Rotation offsets r[x][y] (FIPS 202, rho step), indexed lane = x + 5 * y.
_ROT = [
    [0, 36, 3, 41, 18],
    [1, 44, 10, 45, 2],
    [62, 6, 43, 15, 61],
    [28, 55, 25, 21, 56],
    [27, 20, 39, 8, 14],
]

RATE_BYTES = 136  # Keccak-256 rate


def _rotl(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(a: np.ndarray) -> None:
    """Keccak-f[1600] in place on ``a`` of shape (N, 25) uint64."""
    for rc in _RC:
        c = a[:, 0:5] ^ a[:, 5:10] ^ a[:, 10:15] ^ a[:, 15:20] ^ a[:, 20:25]
        d = np.empty_like(c)
        for x in range(5):
            d[:, x] = c[:, (x - 1) % 5] ^ _rotl(c[:, (x + 1) % 5], 1)
        for y in range(5):
            a[:, 5 * y:5 * y + 5] ^= d
        b = np.empty_like(a)
        for x in range(5):
            for y in range(5):
                b[:, y + 5 * ((2 * x + 3 * y) % 5)] = _rotl(a[:, x + 5 * y], _ROT[x][y])
        for y in range(5):
            row = b[:, 5 * y:5 * y + 5]
            for x in range(5):
                a[:, x + 5 * y] = row[:, x] ^ (~row[:, (x + 1) % 5] & row[:, (x + 2) % 5])
        a[:, 0] ^= rc


def keccak256(messages: list[bytes]) -> list[bytes]:
    """Keccak-256 digests of messages shorter than one block (136 bytes)."""
    n = len(messages)
    if n == 0:
        return []
    block = np.zeros((n, RATE_BYTES), dtype=np.uint8)
    for i, m in enumerate(messages):
        if len(m) >= RATE_BYTES:
            raise ValueError("message longer than one Keccak block")
        block[i, :len(m)] = np.frombuffer(m, dtype=np.uint8)
        block[i, len(m)] ^= 0x01
        block[i, RATE_BYTES - 1] ^= 0x80
    state = np.zeros((n, 25), dtype=np.uint64)
    state[:, :RATE_BYTES // 8] ^= block.view("<u8").reshape(n, RATE_BYTES // 8)
    _permute(state)
    out = state[:, :4].astype("<u8").view(np.uint8).reshape(n, 32)
    return [bytes(row) for row in out]


def checksum_addresses(addresses: pd.Series) -> pd.Series:
    """EIP-55 form of ``0x`` addresses (nulls stay null; input case ignored)."""
    lower = addresses.str.lower()
    unique = [a for a in pd.unique(lower.dropna())]
    bodies = [a[2:] if a.startswith("0x") else a for a in unique]
    digests = keccak256([b.encode("ascii") for b in bodies])
    mapping = {}
    for a, body, digest in zip(unique, bodies, digests):
        nibbles = digest.hex()
        mapping[a] = "0x" + "".join(
            ch.upper() if ch in "abcdef" and int(nibbles[i], 16) >= 8 else ch for i, ch in enumerate(body))
    # an all-null batch would map to floats
    return lower.map(mapping).astype(object)


@F.pandas_udf(StringType())
def _checksum(addresses: pd.Series) -> pd.Series:
    return checksum_addresses(addresses)


def to_checksum(address: Column) -> Column:
    """EIP-55 checksum case of an address column."""
    from blockframe.session import ship_package
    ship_package()
    return _checksum(address)


def export_hash(h: Column) -> Column:
    """Hashes as lower-case hex, except the all-zero hash prints as ``0x0``."""
    return F.when(F.lower(h).rlike("^0x0+$"), F.lit("0x0")).otherwise(F.lower(h))
