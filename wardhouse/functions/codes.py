"""Code decoding as CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "(unknown)"
# Marital status codes and their labels, matched exactly (case-sensitive).
MARITAL_LABELS = {"M": "MARRIED", "S": "SINGLE", "D": "DIVORCE"}
# Gender codes and their labels, matched exactly (case-sensitive).
GENDER_LABELS = {"F": "FEMALE", "M": "MALE"}


def decode(c, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map exact codes to labels; anything else, NULL included, becomes the default."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def decode_marital(c) -> Column:
    return decode(c, MARITAL_LABELS)


def decode_gender(c) -> Column:
    return decode(c, GENDER_LABELS)
