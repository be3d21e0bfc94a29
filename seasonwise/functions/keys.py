"""Composite series keys such as ``A01_PRODUCT1``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonwise.functions._cols import ColumnOrName, as_col


def compose_key(*parts: ColumnOrName, sep: str = "_") -> Column:
    """Join the parts with ``sep``; null as soon as any part is null.

    ``concat`` is used on purpose: ``concat_ws`` would silently skip a null part
    and produce a key that collides with a real one.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(as_col(p))
    return F.concat(*cols)


def split_key_part(key: ColumnOrName, index: int, sep: str = "_") -> Column:
    """Part ``index`` (1-based) of a composite key.

    The first part is the text before the first separator (the whole key when
    there is none); a part past the end is empty text; a null key gives null.
    An id that itself contains the separator is cut, which is why pipelines
    carry the original key columns and use this only on stored keys.
    """
    return F.split_part(as_col(key), F.lit(sep), F.lit(index))
