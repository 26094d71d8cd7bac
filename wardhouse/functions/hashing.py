"""Row fingerprints for change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEPARATOR = "::"


def row_hash(cols: Sequence[str | Column]) -> Column:
    """MD5 hex of the columns as text (dates as yyyy-MM-dd), NULL as the empty string,
    joined by '::'. NULL and '' hash alike, by design of the change rule.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))
