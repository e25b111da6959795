"""Connected regions of popular cells on the grid.

Two popular cells of the same window and event kind are linked when they share an
edge. All cells of one window and kind are labelled together: they are distinct
cells of one grid, so a group never has more rows than the grid has cells (81,920
by default), whatever the number of rides. Windows spread over the cluster, and
one shuffle of the popular cells is all that moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ridestream.settings import DEFAULT_GRID, Grid

REGION_SCHEMA = ("cell_id int, window_end_ms bigint, is_start boolean, cnt bigint, "
                 "region_id int, region_cells int, region_cnt bigint")


def connected(cells: np.ndarray, nx: int) -> np.ndarray:
    """For each of the distinct, ascending ``cells``, the index of the smallest one in its region.

    Linked cells take the smaller label of the two, and labels then point to the
    end of their chain, so that a long region settles in few steps.
    """
    def linked(step: int, has_neighbour: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(cells, cells + step), len(cells) - 1)
        found = np.flatnonzero(has_neighbour & (cells[at] == cells + step))
        return found, at[found]

    everywhere = np.ones(len(cells), bool)
    a, b = (np.concatenate(ends) for ends in zip(linked(1, cells % nx < nx - 1), linked(nx, everywhere)))
    label = np.arange(len(cells))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label[label] != label).any():
            label = label[label]
    return label


def hotspot_regions(popular_cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Each popular cell with its region id, the region's cell count and its summed count.

    ``popular_cells`` has one row per cell_id, window_end_ms and is_start. The
    region id is the smallest cell id in the region.
    """
    nx = grid.nx

    def labelled(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell_id", ignore_index=True)
        ids = cells["cell_id"].to_numpy()
        cells["region_id"] = ids[connected(ids, nx)]
        counts = cells.groupby("region_id")["cnt"]
        return cells.assign(region_cells=counts.transform("size"), region_cnt=counts.transform("sum"))

    return (popular_cells.select("cell_id", "window_end_ms", "is_start", "cnt")
            .groupBy("window_end_ms", "is_start").applyInPandas(labelled, REGION_SCHEMA))
