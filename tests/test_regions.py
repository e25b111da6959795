"""Connected regions against a search from cell to cell."""

import random

from ridestream.operators.regions import hotspot_regions
from ridestream.plans import places
from ridestream.settings import DEFAULT_GRID

NX, NY = DEFAULT_GRID.nx, DEFAULT_GRID.ny


def _regions(counts: dict[int, int]) -> dict[int, tuple[int, int, int]]:
    found = {}
    for first in sorted(counts):
        if first in found:
            continue
        region, todo = {first}, [first]
        while todo:
            y, x = divmod(todo.pop(), NX)
            for i, j in ((x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)):
                cell = i + NX * j
                if 0 <= i < NX and 0 <= j < NY and cell in counts and cell not in region:
                    region.add(cell)
                    todo.append(cell)
        found.update(dict.fromkeys(region, (first, len(region), sum(counts[c] for c in region))))
    return found


def _check(rows, got):
    groups = {}
    for cell, end, is_start, cnt in rows:
        groups.setdefault((end, is_start), {})[cell] = cnt
    want = {(cell, *group, counts[cell], *region) for group, counts in groups.items() for cell, region in _regions(counts).items()}
    found = [(r.cell_id, r.window_end_ms, r.is_start, r.cnt, r.region_id, r.region_cells, r.region_cnt) for r in got]
    assert len(found) == len(rows) and set(found) == want


def test_regions_match_a_search(spark):
    """Random cells, a winding path as long as the grid allows, a full grid and cells on facing borders."""
    rng = random.Random(3)
    rows = [(cell, 1, True, rng.randrange(20, 99)) for cell in rng.sample(range(NX * 40), NX * 22)]
    winding = [x + NX * y for y in range(0, NY, 2) for x in range(NX)]
    winding += [(NX - 1 if y % 4 == 1 else 0) + NX * y for y in range(1, NY - 1, 2)]
    rows += [(cell, 1, False, 20) for cell in winding]
    rows += [(cell, 2, True, 1 << 40) for cell in range(NX * NY)]
    rows += [(cell, 2, False, 20) for cell in (0, NX - 1, NX, 2 * NX - 1, NX * NY - 1)]
    cells = spark.createDataFrame(rows, "cell_id int, window_end_ms bigint, is_start boolean, cnt bigint")
    _check(rows, hotspot_regions(cells).collect())
    assert hotspot_regions(cells.where("false")).count() == 0


def test_regions_of_the_ride_feed(spark, medium):
    got = places.hotspot_regions(spark, medium).collect()
    assert got
    _check([(r.cell_id, r.window_end_ms, r.is_start, r.cnt) for r in got], got)
