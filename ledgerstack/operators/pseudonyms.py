"""Replacing personal values and numbers by others that only a secret links to them.

Numbers go through a permutation of all 64-bit integers, so different ones stay different without any
table of assignments. Texts become keyed hashes. Each column has a key of its own, derived from the secret;
the secret itself never reaches a query plan or a file.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6
_HALF = 0xFFFFFFFF


def _key(secret: str, purpose: str) -> bytes:
    return hmac.new(secret.encode(), purpose.encode(), hashlib.sha256).digest()


def replaced_number(number: Column | str, secret: str, purpose: str) -> Column:
    """Another bigint for each value, by a permutation that depends on ``secret`` and ``purpose``; NULL stays NULL.

    Each round mixes one half of the bits into the other by a hash that needs the key.
    """
    value = F.col(number) if isinstance(number, str) else number
    keys = F.array(*[F.lit(_key(secret, f"{purpose} {i}")) for i in range(ROUNDS)])

    def mix(halves: Column, key: Column) -> Column:
        digest = F.sha2(F.concat(key, halves["right"].cast("string").cast("binary")), 256)
        return F.struct(halves["right"].alias("left"),
                        halves["left"].bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")).alias("right"))

    start = F.struct(F.shiftrightunsigned(value, 32).alias("left"), value.bitwiseAND(F.lit(_HALF)).alias("right"))
    return F.when(value.isNotNull(), F.aggregate(keys, start, mix, lambda h: F.shiftleft(h["left"], 32).bitwiseOR(h["right"])))


def replaced_text(text: Column | str, secret: str, purpose: str) -> Column:
    """32 hexadecimal digits in upper case for each text; NULL stays NULL."""
    value = F.col(text) if isinstance(text, str) else text
    key = _key(secret, purpose)
    # a hash of a hash, each with its own half of the key, can't be extended by text of one's own
    inner = F.sha2(F.concat(F.lit(key[:16]), value.cast("binary")), 256)
    return F.upper(F.substring(F.sha2(F.concat(F.lit(key[16:]), inner.cast("binary")), 256), 1, 32))
