"""Box test, event point, grid cells and cell centres as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestream.settings import DEFAULT_BOX, DEFAULT_GRID, Box, Grid


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_box(lon: str | Column, lat: str | Column, box: Box = DEFAULT_BOX) -> Column:
    """True when the point lies in the box, edges included.

    The bounds are compared as float32, like the coordinates. Null gives null
    and NaN gives false (Spark orders NaN above every number), so a filter on
    this expression drops both.
    """
    lon, lat = _col(lon), _col(lat)
    west, east = F.lit(box.west).cast("float"), F.lit(box.east).cast("float")
    south, north = F.lit(box.south).cast("float"), F.lit(box.north).cast("float")
    return (lon >= west) & (lon <= east) & (lat >= south) & (lat <= north)


def both_in_box(box: Box = DEFAULT_BOX) -> Column:
    """True when the start point and the end point are both in the box, else false."""
    return F.coalesce(
        in_box("start_lon", "start_lat", box) & in_box("end_lon", "end_lat", box),
        F.lit(False),
    )


def event_lon() -> Column:
    """Longitude where the event happens: pickup for a start, drop-off for an end."""
    return F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))


def event_lat() -> Column:
    """Latitude where the event happens: pickup for a start, drop-off for an end."""
    return F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))


def cell_x(lon: str | Column, grid: Grid = DEFAULT_GRID) -> Column:
    lon = _col(lon).cast("double")
    x = F.floor((lon - F.lit(grid.west)) * F.lit(float(grid.cells_per_degree)))
    return F.least(F.greatest(x, F.lit(0)), F.lit(grid.nx - 1))


def cell_y(lat: str | Column, grid: Grid = DEFAULT_GRID) -> Column:
    lat = _col(lat).cast("double")
    y = F.floor((F.lit(grid.north) - lat) * F.lit(float(grid.cells_per_degree)))
    return F.least(F.greatest(y, F.lit(0)), F.lit(grid.ny - 1))


def cell_id(lon: str | Column, lat: str | Column, grid: Grid = DEFAULT_GRID,
            box: Box = DEFAULT_BOX) -> Column:
    """Grid cell of a point, computed in double; null outside the box.

    The box test guards the integer cast, so NaN or far-away points never
    reach it.
    """
    cid = cell_x(lon, grid) + F.lit(grid.nx) * cell_y(lat, grid)
    return F.when(in_box(lon, lat, box), cid.cast("int"))


def cell_center_lon(cell: str | Column, grid: Grid = DEFAULT_GRID) -> Column:
    """Longitude of a cell centre, as float."""
    c = _col(cell)
    return (F.lit(grid.west) + (F.pmod(c, F.lit(grid.nx)) + F.lit(0.5)) / F.lit(float(grid.cells_per_degree))).cast("float")


def cell_center_lat(cell: str | Column, grid: Grid = DEFAULT_GRID) -> Column:
    """Latitude of a cell centre, as float."""
    c = _col(cell)
    row = F.floor(c / F.lit(grid.nx))
    return (F.lit(grid.north) - (row + F.lit(0.5)) / F.lit(float(grid.cells_per_degree))).cast("float")
