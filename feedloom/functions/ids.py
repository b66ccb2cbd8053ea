"""Content ids of posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_id(fields: Sequence[Column]) -> Column:
    """Lowercase hex MD5 of the UTF-8 tab-join of the fields, a null field counting as ''.

    ``concat_ws`` skips nulls, which would shift the fields, so each one is
    coalesced to the empty string first.
    """
    parts = [F.coalesce(f.cast("string"), F.lit("")) for f in fields]
    return F.md5(F.concat_ws("\t", *parts))
