"""Postal-code staging: readings joined to the postal mapping on a 0.01-degree grid.

The mapping holds unrounded geocoded points, several per cell and possibly
repeated.  Staging joins every uncoded reading to every mapping row of its
cell, so a cell with n mapping rows yields n staged copies of each of its
readings.  That multiplication is the staging model's definition and is kept;
``one_per_cell`` offers the de-duplicated variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.functions.columns import grid_index
from roomwise.schemas import STAGING_COLUMNS

CELL_KEYS = ["cell_lat", "cell_lon"]


def with_cell(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add the integer grid cell of each point (NULL when a coordinate is NULL)."""
    return df.withColumn("cell_lat", grid_index(lat)).withColumn("cell_lon", grid_index(lon))


def mapping_cells(mapping: DataFrame, one_per_cell: bool = False) -> DataFrame:
    """Mapping rows keyed by cell, ``mapped_code`` holding their postal code.

    ``one_per_cell`` keeps only the smallest code of each cell, which removes
    the fan-out of repeated points (partial aggregation happens map-side).
    """
    cells = with_cell(mapping.filter(F.col("postal_code").isNotNull())).select(
        *CELL_KEYS, F.col("postal_code").alias("mapped_code"))
    if one_per_cell:
        cells = cells.groupBy(*CELL_KEYS).agg(F.min("mapped_code").alias("mapped_code"))
    return cells


def uncoded(readings: DataFrame) -> Column:
    return (F.col("postal_code").isNull() & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull())


def stage_readings(readings: DataFrame, mapping: DataFrame, one_per_cell: bool = False,
                   keep_coded: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows: uncoded readings with the code of each mapping row in their cell.

    Readings that already carry a code, lie in unmapped cells or lack
    coordinates are dropped.  ``keep_coded`` also stages coded readings,
    keeping their own code, and ``extra`` names columns to add.  The join is an equi-join on the integer cell;
    a small mapping is broadcast by the planner, a large one is shuffled and
    AQE splits hot cells.
    """
    keep = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) if keep_coded else uncoded(readings)
    left = with_cell(readings.filter(keep))
    joined = left.join(mapping_cells(mapping, one_per_cell), CELL_KEYS, "inner")
    return joined.select(
        *[F.coalesce(F.col("postal_code"), F.col("mapped_code")).alias("postal_code")
          if c == "postal_code" else F.col(c) for c in [*STAGING_COLUMNS, *extra]])


def high_water_mark(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """One row: the largest value of ``column``, NULL for an empty table."""
    return df.agg(F.max(column).alias("high_water_mark"))


def newer_than_target(new_rows: DataFrame, target: DataFrame, column: str = "timestamp") -> DataFrame:
    """Rows strictly newer than the target's newest; every row when the target is empty.

    The mark is a scalar subquery that Spark evaluates once; the comparison is
    strict, so rows tied with the mark and late rows are not appended.
    """
    mark = target.agg(F.max(column)).scalar()
    return new_rows.filter(mark.isNull() | (F.col(column) > mark))
