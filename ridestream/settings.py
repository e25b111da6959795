"""Fixed parameters of the ride workload: the box, the grid and the windows.

The box and the cell size are binary fractions, so every edge and every cell
centre is exact in float32 and in double; comparisons against float columns
are therefore exact.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """Geographic bounding box, edges inclusive, in degrees."""

    west: float = -74.3125
    east: float = -73.6875
    south: float = 40.4375
    north: float = 40.9375


@dataclass(frozen=True)
class Grid:
    """Row-major grid of square cells numbered from the north-west corner.

    cell_id = x + nx * y with x counted east from ``west`` and y counted south
    from ``north``; points on the east and south edges fall in the last column
    and row.
    """

    west: float = -74.3125
    north: float = 40.9375
    cells_per_degree: int = 512
    nx: int = 320
    ny: int = 256

    @property
    def step(self) -> float:
        return 1.0 / self.cells_per_degree

    @property
    def cells(self) -> int:
        return self.nx * self.ny


@dataclass(frozen=True)
class Windows:
    """Sliding event-time windows, epoch aligned and half open."""

    size_ms: int = 15 * 60 * 1000
    slide_ms: int = 5 * 60 * 1000
    watermark_delay_ms: int = 60 * 1000

    @property
    def per_event(self) -> int:
        return self.size_ms // self.slide_ms

    @property
    def size(self) -> str:
        return f"{self.size_ms // 1000} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_ms // 1000} seconds"

    @property
    def delay(self) -> str:
        return f"{self.watermark_delay_ms // 1000} seconds"


DEFAULT_BOX = Box()
DEFAULT_GRID = Grid()
DEFAULT_WINDOWS = Windows()
TUMBLING_WINDOWS = Windows(size_ms=15 * 60 * 1000, slide_ms=15 * 60 * 1000)

# Popularity threshold: a cell is popular in a window with at least this many events.
POPULAR_THRESHOLD = 20

# Topic that carries cleansed rides between the cleansing and the places jobs.
CLEANSED_RIDES_TOPIC = "cleansedRides"

# Search index that receives popular places, its optional mapping type and bulk size.
PLACES_INDEX = "nyc-places"
PLACES_DOC_TYPE = "popular-locations"
BULK_ACTIONS = 10

# Column order of a ride record in files and messages.
RIDE_FIELDS = (
    "ride_id", "is_start", "start_time", "end_time",
    "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt",
)
