"""Signed feature hashing of tokens.

``md5`` (the default) is built from Spark's ``md5`` and stays in the JVM.
``murmur3`` reproduces signed 32-bit MurmurHash3 (x86, seed 0) for bucket-exact
compatibility with models hashed that way; it runs as an Arrow-batched pandas
UDF that hashes the distinct tokens of a batch together.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need no install step.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_FEATURES = 2**20


def md5_signed_hash(token: Column) -> Column:
    """First 8 hex digits of MD5(UTF-8 token) as a signed 32-bit value (BIGINT)."""
    unsigned = F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
    # Shifting there and back spreads bit 31, the sign. Comparing would compute the hash once more.
    return F.shiftright(F.shiftleft(unsigned, 32), 32)


def bucket_of(h: Column, n_features: int = N_FEATURES) -> Column:
    """Feature index ``|h| mod n_features``; ``h`` is a BIGINT so |-2^31| fits."""
    return F.pmod(F.abs(h), F.lit(n_features)).cast("bigint")


def sign_of(h: Column) -> Column:
    return F.when(h >= 0, F.lit(1)).otherwise(F.lit(-1))


def _scramble(block: np.ndarray) -> np.ndarray:
    block = block * np.uint32(0xCC9E2D51)
    return (block << 15 | block >> 17) * np.uint32(0x1B873593)


def murmur3_32(tokens: list[bytes]) -> np.ndarray:
    """Signed MurmurHash3 (x86, 32-bit, seed 0) of every token, as 64-bit integers.

    All tokens advance together, one four-byte block at a time.
    """
    size = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    start = np.cumsum(size) - size
    data = np.frombuffer(b"".join(tokens) + bytes(4), dtype=np.uint8).astype(np.uint32)
    blocks = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    h = np.zeros(len(tokens), dtype=np.uint32)
    at, longer = 0, np.flatnonzero(size >= 4)
    while len(longer):
        mixed = h[longer] ^ _scramble(blocks[start[longer] + at])
        h[longer] = (mixed << 13 | mixed >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
        at += 4
        longer = longer[size[longer] >= at + 4]
    rest = size % 4
    h ^= _scramble(blocks[start + size - rest] & ((1 << 8 * rest) - 1).astype(np.uint32))
    h ^= size.astype(np.uint32)
    h = (h ^ h >> 16) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> 13) * np.uint32(0xC2B2AE35)
    return (h ^ h >> 16).view(np.int32).astype(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def murmur3_hashes(tokens: pd.Series) -> pd.Series:
    """Signed MurmurHash3 of every token of each array, as BIGINTs.

    Each distinct token of an Arrow batch is hashed once.
    """
    flat = tokens.explode().dropna()
    codes, distinct = pd.factorize(flat)
    hashes = murmur3_32([token.encode("utf-8") for token in distinct])[codes]
    ends = np.cumsum([0 if row is None else len(row) for row in tokens])
    return pd.Series(
        [None if row is None else hashes[end - len(row) : end] for row, end in zip(tokens, ends)], index=tokens.index, dtype=object
    )


def token_hashes(tokens: Column, hash_name: str = "md5") -> Column:
    """Array of signed hashes, aligned with the token array."""
    if hash_name == "md5":
        return F.transform(tokens, md5_signed_hash)
    if hash_name == "murmur3":
        return murmur3_hashes(tokens)
    raise ValueError(f"unknown hash {hash_name!r}")
