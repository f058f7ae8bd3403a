"""Range join of integer points to inclusive ranges, implemented as an equi-join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import broadcast_limit, lookup_join, row_bytes

# The cell size is increased until the replication of wide ranges fits this budget.
_COPIES_PER_RANGE = 2
_FREE_COPIES = 100_000

_CELL = "_cell"
_LONG_BOUNDS = (-(2**63), 2**63 - 1)


class RangeIndex:
    """A binned index of ranges for joins on ``start <= value <= end``.

    Spark would run that condition as a nested loop join. Instead, values are binned into cells of
    size ``2 ** cell_bits`` and each range is replicated to every cell it overlaps, so a point is
    compared only with the ranges in its own cell, once each.

    A single pass over ``ranges`` chooses the cell size, roughly the median range width, and determines
    whether the replicated ranges are ``small`` enough to broadcast. ``domain`` bounds the point values,
    so that ranges are not replicated outside it.
    """

    def __init__(
        self,
        ranges: DataFrame,
        start: str,
        end: str,
        *,
        domain: tuple[int, int] = _LONG_BOUNDS,
        cell_bits: int | None = None,
    ) -> None:
        self._start, self._end = F.col(start), F.col(end)
        lower = F.greatest(self._start, F.lit(domain[0])).cast("long")
        upper = F.least(self._end, F.lit(domain[1])).cast("long")
        ranges = ranges.filter((self._start <= self._end) & (lower <= upper))

        width = upper.cast("double") - lower.cast("double") + 1
        sizes = ranges.select(width.alias("width"), row_bytes(ranges).alias("bytes"))
        stats = sizes.selectExpr(
            "count(*)",
            "percentile_approx(width, 0.5, 100)",
            "sum(width)",
            "sum(bytes)",
            "sum(bytes * width)",
        ).first()
        count, median_width, total_width, total_bytes, width_weighted_bytes = (
            n or 0 for n in stats
        )

        if cell_bits is None:
            min_cell_width = total_width / (_COPIES_PER_RANGE * count + _FREE_COPIES)
            cell_bits = min(
                63, math.ceil(math.log2(max(median_width, min_cell_width, 1)))
            )
        # A range overlaps fewer than width / cell size + 2 cells.
        self._bytes = 2 * total_bytes + width_weighted_bytes / 2**cell_bits
        self.small: bool = self._bytes <= broadcast_limit(ranges.sparkSession)
        self._cell_bits = cell_bits
        self._copies = ranges.withColumn(
            _CELL, F.explode(F.sequence(self._cell(lower), self._cell(upper)))
        )

    def join(self, points: DataFrame, value_col: str, how: str = "inner") -> DataFrame:
        """Join ``points`` to the ranges containing ``value_col``, as an inner, left, semi or anti join.

        Unless the index is ``small``, the points are read twice: once to detect the hot cells to salt,
        and once for the shuffle. The two sides must not share column names.
        """
        point = F.col(value_col)
        binned = points.withColumn(_CELL, self._cell(point.cast("long")))
        in_range = point.between(self._start, self._end)
        joined = lookup_join(
            binned,
            self._copies,
            [_CELL],
            how,
            condition=in_range,
            right_bytes=self._bytes,
        )
        return joined.drop(_CELL)

    def _cell(self, value: Column) -> Column:
        return F.shiftright(value, self._cell_bits)
