"""Deterministic hash keys for repeatable sampling and splitting.

* `fingerprint64` is the 64-bit FarmHash Fingerprint64 of a UTF-8 string,
  read as a signed integer. Spark has no FarmHash, so it runs as an
  Arrow-batched pandas UDF whose arithmetic is vectorised with numpy: rows are
  bucketed by byte length and each bucket is hashed with whole-array uint64
  operations, which wrap modulo 2^64 like the published C++ code.
* `unit_fraction` maps an id to [0, 1) from the first 13 hex digits (52 bits)
  of an md5 digest, entirely with built-in JVM functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# FarmHash 64-bit multiplicative constants k0, k1, k2.
K0 = 0xC3A5C85C97CB3127
K1 = 0xB492B66FBE98F273
K2 = 0x9AE16A3B2F90404F
MASK = (1 << 64) - 1

_K0 = np.uint64(K0)
_K1 = np.uint64(K1)
_K2 = np.uint64(K2)


# --- scalar implementation (Python ints) -----------------------------------


def _rot(v: int, s: int) -> int:
    return v if s == 0 else ((v >> s) | (v << (64 - s))) & MASK


def _smix(v: int) -> int:
    return v ^ (v >> 47)


def _f64(b: bytes, i: int) -> int:
    return int.from_bytes(b[i : i + 8], "little")


def _f32(b: bytes, i: int) -> int:
    return int.from_bytes(b[i : i + 4], "little")


def _h16(u: int, v: int, mul: int) -> int:
    a = ((u ^ v) * mul) & MASK
    a ^= a >> 47
    b = ((v ^ a) * mul) & MASK
    b ^= b >> 47
    return (b * mul) & MASK


def _len0to16(b: bytes) -> int:
    n = len(b)
    if n >= 8:
        mul = (K2 + n * 2) & MASK
        a = (_f64(b, 0) + K2) & MASK
        bb = _f64(b, n - 8)
        c = (_rot(bb, 37) * mul + a) & MASK
        d = ((_rot(a, 25) + bb) * mul) & MASK
        return _h16(c, d, mul)
    if n >= 4:
        mul = (K2 + n * 2) & MASK
        a = _f32(b, 0)
        return _h16((n + (a << 3)) & MASK, _f32(b, n - 4), mul)
    if n > 0:
        y = (b[0] + (b[n >> 1] << 8)) & 0xFFFFFFFF
        z = (n + (b[n - 1] << 2)) & 0xFFFFFFFF
        return (_smix(((y * K2) & MASK) ^ ((z * K0) & MASK)) * K2) & MASK
    return K2


def _len17to32(b: bytes) -> int:
    n = len(b)
    mul = (K2 + n * 2) & MASK
    a = (_f64(b, 0) * K1) & MASK
    bb = _f64(b, 8)
    c = (_f64(b, n - 8) * mul) & MASK
    d = (_f64(b, n - 16) * K2) & MASK
    return _h16(
        (_rot((a + bb) & MASK, 43) + _rot(c, 30) + d) & MASK,
        (a + _rot((bb + K2) & MASK, 18) + c) & MASK,
        mul,
    )


def _len33to64(b: bytes) -> int:
    n = len(b)
    mul = (K2 + n * 2) & MASK
    a = (_f64(b, 0) * K2) & MASK
    bb = _f64(b, 8)
    c = (_f64(b, n - 8) * mul) & MASK
    d = (_f64(b, n - 16) * K2) & MASK
    y = (_rot((a + bb) & MASK, 43) + _rot(c, 30) + d) & MASK
    z = _h16(y, (a + _rot((bb + K2) & MASK, 18) + c) & MASK, mul)
    e = (_f64(b, 16) * mul) & MASK
    f = _f64(b, 24)
    g = ((y + _f64(b, n - 32)) * mul) & MASK
    h = ((z + _f64(b, n - 24)) * mul) & MASK
    return _h16(
        (_rot((e + f) & MASK, 43) + _rot(g, 30) + h) & MASK,
        (e + _rot((f + a) & MASK, 18) + g) & MASK,
        mul,
    )


def _weak32(b: bytes, i: int, a: int, bb: int) -> tuple[int, int]:
    w, x, y, z = _f64(b, i), _f64(b, i + 8), _f64(b, i + 16), _f64(b, i + 24)
    a = (a + w) & MASK
    bb = _rot((bb + a + z) & MASK, 21)
    c = a
    a = (a + x + y) & MASK
    bb = (bb + _rot(a, 44)) & MASK
    return (a + z) & MASK, (bb + c) & MASK


def _long(b: bytes) -> int:
    n = len(b)
    seed = 81
    x = seed
    y = (seed * K1 + 113) & MASK
    z = (_smix((y * K2 + 113) & MASK) * K2) & MASK
    v = (0, 0)
    w = (0, 0)
    x = (x * K2 + _f64(b, 0)) & MASK
    end = ((n - 1) // 64) * 64
    last64 = end + ((n - 1) & 63) - 63
    s = 0
    while True:
        x = (_rot((x + y + v[0] + _f64(b, s + 8)) & MASK, 37) * K1) & MASK
        y = (_rot((y + v[1] + _f64(b, s + 48)) & MASK, 42) * K1) & MASK
        x ^= w[1]
        y = (y + v[0] + _f64(b, s + 40)) & MASK
        z = (_rot((z + w[0]) & MASK, 33) * K1) & MASK
        v = _weak32(b, s, (v[1] * K1) & MASK, (x + w[0]) & MASK)
        w = _weak32(b, s + 32, (z + w[1]) & MASK, (y + _f64(b, s + 16)) & MASK)
        z, x = x, z
        s += 64
        if s == end:
            break
    mul = (K1 + ((z & 0xFF) << 1)) & MASK
    s = last64
    w0 = (w[0] + ((n - 1) & 63)) & MASK
    v0 = (v[0] + w0) & MASK
    w0 = (w0 + v0) & MASK
    v = (v0, v[1])
    w = (w0, w[1])
    x = (_rot((x + y + v[0] + _f64(b, s + 8)) & MASK, 37) * mul) & MASK
    y = (_rot((y + v[1] + _f64(b, s + 48)) & MASK, 42) * mul) & MASK
    x ^= (w[1] * 9) & MASK
    y = (y + v[0] * 9 + _f64(b, s + 40)) & MASK
    z = (_rot((z + w[0]) & MASK, 33) * mul) & MASK
    v = _weak32(b, s, (v[1] * mul) & MASK, (x + w[0]) & MASK)
    w = _weak32(b, s + 32, (z + w[1]) & MASK, (y + _f64(b, s + 16)) & MASK)
    z, x = x, z
    return _h16(
        (_h16(v[0], w[0], mul) + _smix(y) * K0 + z) & MASK,
        (_h16(v[1], w[1], mul) + x) & MASK,
        mul,
    )


def fingerprint64_bytes(b: bytes) -> int:
    """FarmHash Fingerprint64 of `b` as a signed 64-bit integer."""
    n = len(b)
    if n <= 16:
        h = _len0to16(b)
    elif n <= 32:
        h = _len17to32(b)
    elif n <= 64:
        h = _len33to64(b)
    else:
        h = _long(b)
    return h - (1 << 64) if h >= (1 << 63) else h


# --- vectorised implementation (numpy uint64) -------------------------------


def _vrot(v: np.ndarray, s: int) -> np.ndarray:
    return (v >> np.uint64(s)) | (v << np.uint64(64 - s))


def _vh16(u: np.ndarray, v: np.ndarray, mul: np.ndarray) -> np.ndarray:
    a = (u ^ v) * mul
    a ^= a >> np.uint64(47)
    b = (v ^ a) * mul
    b ^= b >> np.uint64(47)
    return b * mul


def _fetch(buf: np.ndarray, off: np.ndarray, width: int) -> np.ndarray:
    idx = off[:, None] + np.arange(width)
    raw = np.ascontiguousarray(np.take_along_axis(buf, idx, axis=1))
    return raw.view("<u8" if width == 8 else "<u4").reshape(-1).astype(np.uint64)


def _hash_group(buf: np.ndarray, n: int) -> np.ndarray:
    """Hash rows of `buf` (uint8, one row per string, all of byte length n)."""
    rows = buf.shape[0]
    ln = np.full(rows, n, dtype=np.int64)
    z = np.zeros(rows, dtype=np.int64)
    mul = np.full(rows, (K2 + n * 2) & MASK, dtype=np.uint64)
    if n >= 8 and n <= 16:
        a = _fetch(buf, z, 8) + _K2
        b = _fetch(buf, ln - 8, 8)
        c = _vrot(b, 37) * mul + a
        d = (_vrot(a, 25) + b) * mul
        return _vh16(c, d, mul)
    if 4 <= n < 8:
        a = _fetch(buf, z, 4)
        return _vh16(np.uint64(n) + (a << np.uint64(3)), _fetch(buf, ln - 4, 4), mul)
    if 17 <= n <= 32:
        a = _fetch(buf, z, 8) * _K1
        b = _fetch(buf, z + 8, 8)
        c = _fetch(buf, ln - 8, 8) * mul
        d = _fetch(buf, ln - 16, 8) * _K2
        return _vh16(_vrot(a + b, 43) + _vrot(c, 30) + d, a + _vrot(b + _K2, 18) + c, mul)
    if 33 <= n <= 64:
        a = _fetch(buf, z, 8) * _K2
        b = _fetch(buf, z + 8, 8)
        c = _fetch(buf, ln - 8, 8) * mul
        d = _fetch(buf, ln - 16, 8) * _K2
        y = _vrot(a + b, 43) + _vrot(c, 30) + d
        zz = _vh16(y, a + _vrot(b + _K2, 18) + c, mul)
        e = _fetch(buf, z + 16, 8) * mul
        f = _fetch(buf, z + 24, 8)
        g = (y + _fetch(buf, ln - 32, 8)) * mul
        h = (zz + _fetch(buf, ln - 24, 8)) * mul
        return _vh16(_vrot(e + f, 43) + _vrot(g, 30) + h, e + _vrot(f + a, 18) + g, mul)
    raise ValueError(n)


def fingerprint64_array(values: pd.Series) -> pd.Series:
    """Vectorised FarmHash Fingerprint64 of a Series of strings (None stays None)."""
    out = pd.Series(pd.array([None] * len(values), dtype="Int64"), index=values.index)
    present = values.notna().to_numpy()
    if not present.any():
        return out
    encoded = [s.encode("utf-8") for s in values[present]]
    lengths = np.fromiter((len(b) for b in encoded), dtype=np.int64, count=len(encoded))
    result = np.zeros(len(encoded), dtype=np.uint64)
    for n in np.unique(lengths):
        sel = np.nonzero(lengths == n)[0]
        if n < 4 or n > 64:
            result[sel] = [fingerprint64_bytes(encoded[i]) & MASK for i in sel]
            continue
        buf = np.frombuffer(b"".join(encoded[i] for i in sel), dtype=np.uint8).reshape(len(sel), int(n))
        result[sel] = _hash_group(buf, int(n))
    out[present] = result.view(np.int64)
    return out


@pandas_udf(T.LongType())
def _fingerprint64_udf(values: pd.Series) -> pd.Series:
    return fingerprint64_array(values)


def fingerprint64(text: Column) -> Column:
    """FarmHash Fingerprint64 of a string column, as a signed BIGINT."""
    return _fingerprint64_udf(text)


def unit_fraction(id_col: Column, salt: str) -> Column:
    """Uniform value in [0, 1) from md5(decimal id || salt): its first 13 hex
    digits read as an integer and divided by 2^52."""
    digest = F.md5(F.concat(id_col.cast("string"), F.lit(salt)))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long").cast("double") / float(1 << 52)
