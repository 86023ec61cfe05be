"""Square grid cells that turn a spatial join into an equi-join.

A shape is indexed under every cell that its bounding box touches, and a point joins on its own
cell, so matches are neither missed nor duplicated. This is efficient only when cells and shapes
are of similar size, so shapes are grouped into *tiers*, each with its own cell size. A typical
layer has one tier; a grid that spans a continent by mistake gets a separate tier instead of
exploding into billions of cells.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridmatch.functions import geohash
from gridmatch.operators.lookup import row_size_sql
from gridmatch.session import materialize_with_metrics

# A shape's scale is the smallest n for which its bounding box fits in a square of 2**n degrees.
_SCALES = range(-20, 10)
# A tier accepts shapes of another scale if that adds at most this much work per shape in the
# layer, but never accepts a shape more than 2**6 cells wide.
_EXTRA_WORK_PER_SHAPE = 4
_MIN_EXTRA_WORK = 2**14
_MAX_SCALES_ABOVE = 6
# Exceeds the column count of the finest tier. With a power of two, row and column bits would
# collide in Spark's bigint hash, and a city's cells would share a few hundred hash values.
_ROW_STRIDE = 2_654_435_761


@dataclass(frozen=True)
class Tier:
    """A grid with cells of ``2**scale`` degrees that indexes shapes of the ``members`` scales."""

    scale: int
    members: tuple[int, ...]

    @property
    def size(self) -> float:
        """The side length of a cell in degrees."""
        return 2.0**self.scale

    def step(self, degrees: str) -> str:
        """Return SQL for the grid row of a latitude or the grid column of a longitude."""
        return f"floor({degrees} * {1 / self.size}D)"

    def cell(self, lat: str, lon: str) -> str:
        """Return SQL for the key of the cell that contains a position."""
        return _cell_key_sql(self.step(lat), self.step(lon))

    def by_row(self, shapes: DataFrame) -> DataFrame:
        """Explode each shape into one record per grid ``_row`` that its bounding box touches."""
        return shapes.selectExpr("*", f"{self._each_step('lat')} AS _row")

    def by_cell(self, shape_rows: DataFrame) -> DataFrame:
        """Explode the output of :meth:`by_row` by grid ``_column`` and add the ``_cell`` key."""
        shape_cells = shape_rows.selectExpr("*", f"{self._each_step('lon')} AS _column")
        return shape_cells.selectExpr(
            "*", f"{_cell_key_sql('_row', '_column')} AS _cell"
        )

    def cover(self, shapes: DataFrame) -> DataFrame:
        """Explode each shape into one record per ``_cell`` that its bounding box touches."""
        return self.by_cell(self.by_row(shapes)).drop("_row", "_column")

    def _each_step(self, axis: str) -> str:
        return (
            f"explode(sequence({self.step(f'min_{axis}')}, {self.step(f'max_{axis}')}))"
        )


@dataclass(frozen=True)
class GeohashTier:
    """The grid of a lookup table keyed by fixed-length geohashes."""

    length: int

    def cell(self, lat: str, lon: str) -> str:
        """Return SQL for the key of the cell that contains a position."""
        return geohash.cell_of.sql(
            f"named_struct('lat', {lat}, 'lon', {lon})", self.length
        )


def _cell_key_sql(row: str, column: str) -> str:
    """Return SQL that packs a row and column into one bigint, Spark's fastest join key type."""
    return f"({row} * {_ROW_STRIDE} + {column})"


def plan_tiers(shapes_per_scale: Counter[int]) -> list[Tier]:
    """Group scales into as few tiers as the work budget allows, ordered finest first.

    The most frequent scales determine the cell sizes.
    """
    budget = max(_EXTRA_WORK_PER_SHAPE * shapes_per_scale.total(), _MIN_EXTRA_WORK)

    def fits_in_tier(scale: int, count: int, tier_scale: int) -> bool:
        area_ratio = 4 ** abs(scale - tier_scale)
        if scale < tier_scale:
            return count * min(count, area_ratio) <= budget
        return scale - tier_scale <= _MAX_SCALES_ABOVE and count * area_ratio <= budget

    scales_by_tier: dict[int, list[int]] = {}
    for scale, count in sorted(
        shapes_per_scale.items(), key=lambda item: (-item[1], item[0])
    ):
        candidate_tiers = [
            tier_scale
            for tier_scale in scales_by_tier
            if fits_in_tier(scale, count, tier_scale)
        ]
        nearest_tier = min(
            candidate_tiers,
            key=lambda tier_scale: abs(tier_scale - scale),
            default=scale,
        )
        scales_by_tier.setdefault(nearest_tier, []).append(scale)
    return [
        Tier(scale, tuple(scales_by_tier[scale])) for scale in sorted(scales_by_tier)
    ] or [Tier(0, (0,))]


class ProfiledShapes:
    """Shapes with bounding box columns, materialized and counted by scale in a single pass."""

    def __init__(self, shapes: DataFrame):
        extent = f"greatest(max_lat - min_lat, max_lon - min_lon, {2.0 ** _SCALES[0]}D)"
        shapes_with_scale = shapes.selectExpr("*", f"ceil(log2({extent})) AS _scale")
        # The sketch has far more counters than there are scales, so its counts are exact.
        self._rows, scale_counts, self._max_row_bytes = materialize_with_metrics(
            shapes_with_scale,
            f"approx_top_k(_scale, {len(_SCALES)})",
            f"max({row_size_sql(shapes_with_scale)})",
        )
        self.counts = Counter(
            {entry["item"]: entry["count"] for entry in scale_counts or ()}
        )

    def of_scales(self, scales: tuple[int, ...]) -> DataFrame:
        """Return the shapes whose scale is in ``scales``."""
        if self.counts.keys() <= set(scales):
            return self._rows.drop("_scale")
        return self._rows.where(f"_scale IN ({', '.join(map(str, scales))})").drop(
            "_scale"
        )

    def max_cover_bytes(self, scales: tuple[int, ...], tier: Tier) -> int:
        """Return an upper bound on the size in bytes of ``tier.cover(self.of_scales(scales))``."""
        cell_counts = (
            self.counts[s] * (2 ** max(s - tier.scale, 0) + 1) ** 2 for s in scales
        )
        return sum(cell_counts) * self._max_row_bytes
