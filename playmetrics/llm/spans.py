"""Cutting spans out of texts that are joined back by document."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """Names one document: its id and a digest of its text.

    Rows that repeat both are one document; two texts under one id, or ids that are
    null, stay apart and can still be joined.
    """
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted union of half-open spans; touching spans become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((int(s), int(e)) for s, e in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        elif end > start:
            out.append((start, end))
    return out


def without(text, spans: list[tuple[int, int]]):
    """The rest of a str or bytes after cutting merged spans."""
    at = [0, *(x for span in spans for x in span), len(text)]
    return text[:0].join(text[a:b] for a, b in zip(at[::2], at[1::2]))
