"""HMAC-SHA256 as a Spark expression.

HMAC(K, m) = H((K xor opad) || H((K xor ipad) || m)) (RFC 2104).  With the key
fixed per run, both padded keys are constants, so the whole signature check is
two nested ``sha2`` calls and stays inside whole-stage code generation: no
Python runs per row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes


def _padded_keys(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256(secret: str, message: Column) -> Column:
    """Binary HMAC-SHA256 of a binary column under ``secret``."""
    inner_key, outer_key = _padded_keys(secret)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_key), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer_key), inner), 256))


def hmac_sha256_base64(secret: str, text: Column) -> Column:
    """Standard base64 (with padding) of the HMAC of the UTF-8 bytes of ``text``."""
    return F.base64(hmac_sha256(secret, F.encode(text, "UTF-8")))


def signature_matches(secret: str, body: Column, signature: Column) -> Column:
    """True when ``signature`` is exactly the body's HMAC; false for a null body or signature."""
    return F.coalesce((body.isNotNull()) & (signature == hmac_sha256_base64(secret, body)), F.lit(False))
