"""Stable row ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_id(*parts) -> Column:
    """UUID-layout text (8-4-4-4-12 lowercase hex) from the MD5 of ``parts``.

    The same parts always give the same id, so reprocessing a message gives
    the ids it had before; different parts give different ids.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.concat_ws("\u001f", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def random_record_id() -> Column:
    """A fresh random UUID per row, for loads that need no replay stability."""
    return F.expr("uuid()")
