"""Byte codecs of the wide-column store: 4-byte big-endian integers and UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED_32 = 4294967295
_SIGN_BIT = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_bytes(c: Column | str) -> Column:
    """An integer as 4 bytes, big-endian two's complement (-2 is FFFFFFFE).

    Masking to 32 bits before ``hex`` keeps negative numbers at four bytes.
    """
    masked = _col(c).cast("bigint").bitwiseAND(F.lit(_UNSIGNED_32))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


def int32_from_bytes(c: Column | str) -> Column:
    """4 bytes, big-endian two's complement, as INT; null unless exactly 4 bytes."""
    b = _col(c)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _SIGN_BIT, unsigned - F.lit(_UNSIGNED_32 + 1)).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def utf8_bytes(c: Column | str) -> Column:
    """Text as its UTF-8 bytes."""
    return F.encode(_col(c), "UTF-8")
