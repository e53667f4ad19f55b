"""Incremental reads of transaction tables using a high watermark.

Tables are append-only, in ``recorded_at`` order. A watermark holds the latest timestamp read and the row count at that
timestamp, so later arrivals with the same timestamp are also detected. Each table needs its own watermark because
tables are not extracted at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.schema import TIMESTAMP
from starwright.sources.tables import RECORDED_AT

# A timestamp string and a row count, so it can be stored in commit metadata. None until a row has been read.
Watermark = Sequence[str | int] | None


class IncrementalBatch(NamedTuple):
    """The new ``rows``, whether there are ``any``, and the watermark (``mark``) to save after processing them."""

    rows: DataFrame
    any: bool
    mark: Watermark

    @property
    def is_read(self) -> Column:
        """A predicate matching rows at or before the watermark. Later rows are left for the next read."""
        return (
            F.col(RECORDED_AT.name) <= _timestamp_literal(self.mark[0])
            if self.mark
            else F.lit(False)
        )


def read_since_watermark(df: DataFrame, watermark: Watermark) -> IncrementalBatch:
    """Return the rows after ``watermark``, plus the rows at its timestamp if their count has changed."""
    recorded_at = F.col(RECORDED_AT.name)
    watermark_ts, previous_count = watermark or (None, 0)
    recent_df = (
        df.filter(recorded_at >= _timestamp_literal(watermark_ts)) if watermark else df
    )
    (max_ts,) = recent_df.agg(F.max(recorded_at).cast("string")).first()
    if max_ts is None:
        return IncrementalBatch(recent_df, False, watermark)
    at_watermark = recorded_at == _timestamp_literal(watermark_ts)
    at_max = recorded_at == _timestamp_literal(max_ts)
    current_count, count_at_max = (
        df.filter(at_watermark | at_max)
        .agg(F.count_if(at_watermark), F.count_if(at_max))
        .first()
    )
    if watermark and current_count == previous_count:
        return IncrementalBatch(
            recent_df.filter(~at_watermark),
            max_ts != watermark_ts,
            [max_ts, count_at_max],
        )
    return IncrementalBatch(recent_df, True, [max_ts, count_at_max])


def _timestamp_literal(value: str | None) -> Column:
    return F.lit(value).cast(TIMESTAMP)
