"""A global spatial grid that turns radius searches into equi-joins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from cabcompass.functions.geo import KM_PER_DEGREE, cos_degrees, is_on_globe

CELL_COLUMNS = ["_row", "_column"]


@dataclass(frozen=True)
class GlobeGrid:
    """A grid of cells at most `cell_km` high and wide, keyed by `CELL_COLUMNS`.

    Grid rows are latitude bands. Rows nearer a pole have fewer columns, and columns wrap at the
    antimeridian, so a given search radius intersects a similar number of cells at any location.
    """

    cell_km: float

    @property
    def diagonal_km(self) -> float:
        """Upper bound on a cell's diagonal. Every point in a cell is within half of this from its centre."""
        return self.cell_km * math.sqrt(2)

    def with_own_cell(
        self, df: DataFrame, longitude_col: str, latitude_col: str
    ) -> DataFrame:
        """Add the grid cell containing each point, or null for invalid coordinates."""
        x, y = col(longitude_col), col(latitude_col)
        with_grid_row = df.withColumn("_row", when(is_on_globe(x, y), self._row(y)))
        return with_grid_row.withColumn(
            "_column", pmod(self._unwrapped_column(x), self._columns_in_row())
        )

    def with_cells_in_reach(
        self, df: DataFrame, longitude_col: str, latitude_col: str, radius_km: float
    ) -> DataFrame:
        """Explode each point with valid coordinates into one row per cell that may be within `radius_km`."""
        x, y = col(longitude_col), col(latitude_col)
        # Pad the radius so that floating-point error does not exclude a point at exactly `radius_km`.
        radius_degrees = radius_km / KM_PER_DEGREE * (1 + 1e-9)
        south = self._row(greatest(y - radius_degrees, lit(-90.0)))
        north = self._row(least(y + radius_degrees, lit(90.0)))

        half_width = degrees(
            asin(math.sin(math.radians(radius_degrees)) / cos_degrees(y))
        )
        half_width = when(F.abs(y) + radius_degrees < 90, half_width).otherwise(180.0)
        west = self._unwrapped_column(x - half_width)
        east = least(
            self._unwrapped_column(x + half_width), west + self._columns_in_row() - 1
        )
        return (
            df.filter(is_on_globe(x, y))
            .withColumn("_row", explode(sequence(south, north)))
            .withColumn("_column", explode(sequence(west, east)))
            .withColumn("_column", pmod("_column", self._columns_in_row()))
        )

    def centre(self) -> tuple[Column, Column]:
        """Return the longitude and latitude of the centre of each record's cell."""
        return (col("_column") + 0.5) * 360 / self._columns_in_row(), (
            col("_row") + 0.5
        ) * self._row_degrees

    @property
    def _row_degrees(self) -> float:
        return self.cell_km / KM_PER_DEGREE

    def _row(self, latitude: Column) -> Column:
        return floor(latitude / self._row_degrees)

    def _columns_in_row(self) -> Column:
        widest_latitude = (
            least(F.abs("_row"), F.abs(col("_row") + 1)) * self._row_degrees
        )
        return greatest(
            ceil(360 * cos_degrees(widest_latitude) / self._row_degrees), lit(1)
        )

    def _unwrapped_column(self, longitude: Column) -> Column:
        return floor(longitude / 360 * self._columns_in_row())
