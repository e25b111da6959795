"""Jobs downstream of popular places: search documents, the index sink and hotspot regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestream.operators import regions as G
from ridestream.operators import windows as W
from ridestream.plans.rides import POPULAR_PLACES_SQL, cell_window_count, popular_places
from ridestream.session import prepare, run_dir
from ridestream.settings import POPULAR_THRESHOLD
from ridestream.sinks.search_index import IndexTarget, place_documents, send_documents, with_doc_ids
from ridestream.sinks.tables import overwrite_table


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per popular place; all four values are strings."""
    return place_documents(popular_places(spark, data_dir))


def search_index_sink(spark: SparkSession, data_dir: str, target: IndexTarget | None = None) -> DataFrame:
    """Send popular place documents to the index in bulks of ten; returns doc_id and source per document.

    Without a target the bulk requests are written to a folder below the
    work root. A request that cannot be delivered fails the job.
    """
    folder = run_dir(prepare(spark), "search_index_sink")
    docs = overwrite_table(with_doc_ids(search_documents(spark, data_dir)), f"{folder}/documents")
    send_documents(docs, target or IndexTarget(folder=f"{folder}/bulk_requests"))
    return docs


def popular_place_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy spells of popular places, each with its beginning, end and peak."""
    return W.busy_spells(popular_places(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular cells grouped into connected regions per window and event kind."""
    return G.hotspot_regions(W.popular(cell_window_count(spark, data_dir), threshold))


POPULAR_PLACE_EPISODES_SQL = f"""
WITH p AS ({POPULAR_PLACES_SQL}), marked AS (
  SELECT *, coalesce(window_end_ms - lag(window_end_ms) OVER w <> 300000, true) AS begins
  FROM p WINDOW w AS (PARTITION BY lon, lat, is_start ORDER BY window_end_ms)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY lon, lat, is_start ORDER BY window_end_ms) AS spell FROM marked
)
SELECT lon, lat, is_start, min(window_end_ms) - 900000 AS from_ms, max(window_end_ms) AS to_ms, count(*) AS windows,
       max(cnt) AS peak_cnt, first(window_end_ms ORDER BY cnt DESC, window_end_ms) AS peak_end_ms
FROM numbered GROUP BY lon, lat, is_start, spell"""
