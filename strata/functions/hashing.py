"""Hashes, surrogate keys and authenticated column encryption."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def md5_text(col: str | Column) -> Column:
    """Lower-case hex md5 of the value as text; NULL stays NULL."""
    return F.md5(_c(col).cast("string"))


def surrogate_key(cols: Sequence[str | Column]) -> Column:
    """md5 of the parts as text joined by '|', NULL parts as ''."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def encrypt_column(col: str | Column, key: str | Column) -> Column:
    """AES-GCM ciphertext (random IV, authenticated) of the value's UTF-8 bytes."""
    key = key if isinstance(key, Column) else F.lit(key)
    return F.aes_encrypt(_c(col).cast("binary"), key, F.lit("GCM"), F.lit("DEFAULT"))


def decrypt_column(col: str | Column, key: str | Column) -> Column:
    """Plain text back from :func:`encrypt_column`; NULL when the key is wrong or the data altered."""
    key = key if isinstance(key, Column) else F.lit(key)
    return F.try_aes_decrypt(_c(col), key, F.lit("GCM"), F.lit("DEFAULT")).cast("string")
