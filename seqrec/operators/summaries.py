"""Misra-Gries summaries computed inside Python workers.

This module imports nothing from the package, so Spark can ship it to the
workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

SUMMARY = "item string, count long, total long"


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (counters+1)-th largest count, keep positives."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def misra_gries(counters: int):
    """A ``mapInPandas`` function: column ``item`` -> one summary per task."""

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for frame in frames:
            items = frame["item"].dropna()
            total += len(items)
            batch = items.value_counts()
            summary = _reduce(summary.add(batch, fill_value=0).astype("int64"), counters)
        rows = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64")})
        rows["total"] = 0
        marker = pd.DataFrame({"item": [None], "count": [0], "total": [total]})
        yield pd.concat([rows, marker], ignore_index=True)

    return summarise
