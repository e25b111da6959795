"""Streaming ride jobs: cleansing, file and topic ingestion, running sums and popular places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions import geo
from ridestream.operators import rides as R
from ridestream.operators import windows as W
from ridestream.session import prepare, run_dir
from ridestream.settings import DEFAULT_WINDOWS, POPULAR_THRESHOLD, RIDE_FIELDS, Windows
from ridestream.sinks.search_index import IndexTarget, place_documents, send_documents, with_doc_ids
from ridestream.sinks.tables import append_once, append_partition, read_appended, read_latest
from ridestream.sinks.topic import Topic, publish, ride_messages
from ridestream.sources.ride_files import classify_ride_lines
from ridestream.sources.tables import read_table_stream
from ridestream.sources.topic import with_decoded
from ridestream.streaming.runner import run_to_end, start
from ridestream.streaming.totals import STEP, add_sums, carry_totals

BATCH = "batch_id"
VALID_LINE_SCHEMA = ("path string, line_no bigint, ride_id bigint, is_start boolean, start_time timestamp, "
                     "end_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float, "
                     "passenger_cnt smallint")
RUNNING_SCHEMA = "cell_id int, ride_id bigint, is_start boolean, ingest_time timestamp, total bigint"


def cleanse_stream(rides: DataFrame, kept_table: str, topic: Topic, checkpoint: str, trigger: dict | None = None):
    """Keep rides with both endpoints in the box; append them to a table and publish them.

    Each micro-batch replaces its own partition of the table and its own
    sub-folder of a folder topic, so a replayed batch publishes nothing twice.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        kept = R.geofence(batch).persist()
        append_partition(kept, kept_table, BATCH, batch_id)
        publish(ride_messages(kept), topic, batch_id)
        kept.unpersist()
    return start(rides, process, checkpoint, trigger)


def ride_cleansing_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Cleanse the ride event feed as a stream and publish kept events; returns the kept rows."""
    folder = run_dir(prepare(spark), "ride_cleansing_stream", folder)
    rides = read_table_stream(spark, data_dir, "ride_events")
    query = cleanse_stream(rides, f"{folder}/kept", Topic(folder=f"{folder}/topic"), f"{folder}/checkpoint")
    query.awaitTermination()
    return read_appended(spark, f"{folder}/kept", rides.schema)


def ride_file_stream_scan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ride file lines read as a stream: valid rides to a table, invalid lines to quarantine."""
    folder = run_dir(prepare(spark), "ride_file_stream_scan", folder)
    lines = read_table_stream(spark, data_dir, "ride_files")

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = classify_ride_lines(batch).persist()
        append_partition(classified.filter(F.col("status") == "valid").select("path", "line_no", *RIDE_FIELDS),
                         f"{folder}/rides", BATCH, batch_id)
        append_partition(classified.filter(F.col("status") == "invalid").select("path", "line_no", "value", "reason"),
                         f"{folder}/quarantine", BATCH, batch_id)
        classified.unpersist()

    run_to_end(lines, process, f"{folder}/checkpoint")
    return read_appended(spark, f"{folder}/rides", VALID_LINE_SCHEMA)


ARCHIVE_SCHEMA = ("msg_partition int, msg_offset bigint, msg_time timestamp, ride_id bigint, is_start boolean, "
                  "start_time timestamp, end_time timestamp, start_lon float, start_lat float, end_lon float, "
                  "end_lat float, passenger_cnt smallint")


def archive_topic(messages: DataFrame, archive: str, quarantine: str, checkpoint: str,
                  trigger: dict | None = None):
    """Insert decoded messages into the archive once per (partition, offset); quarantine the rest.

    Messages never change, so a merge by key is an insert of the keys not yet
    stored. Each micro-batch anti-joins its keys with the stored keys of other
    batches, read for the batch's offset range only (Parquet statistics skip
    the rest), and replaces its own partition: a replayed batch writes the
    same rows again and a message seen in two batches is stored once.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = with_decoded(batch).persist()
        rides = (decoded.filter(F.col("_ride.ok"))
                 .select("msg_partition", "msg_offset", "msg_time",
                         *[F.col(f"_ride.{c}").alias(c) for c in RIDE_FIELDS])
                 .dropDuplicates(["msg_partition", "msg_offset"]))
        low, high = rides.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        stored = read_appended(batch.sparkSession, archive, ARCHIVE_SCHEMA + ", batch_id bigint", partition="")
        if low is not None and "batch_id" in stored.columns:
            stored_keys = (stored.filter((F.col("batch_id") != F.lit(batch_id))
                                         & F.col("msg_offset").between(low, high))
                           .select("msg_partition", "msg_offset"))
            rides = rides.join(stored_keys, ["msg_partition", "msg_offset"], "left_anti")
        append_partition(rides, archive, BATCH, batch_id)
        append_partition(decoded.filter(~F.col("_ride.ok")).select("msg_partition", "msg_offset", "msg_time", "value"),
                         quarantine, BATCH, batch_id)
        decoded.unpersist()
    return start(messages, process, checkpoint, trigger)


def ride_topic_archive(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Copy the ride topic into an archive table keyed by partition and offset; returns the table."""
    folder = run_dir(prepare(spark), "ride_topic_archive", folder)
    messages = read_table_stream(spark, data_dir, "ride_messages")
    archive_topic(messages, f"{folder}/archive", f"{folder}/quarantine", f"{folder}/checkpoint").awaitTermination()
    return read_appended(spark, f"{folder}/archive", ARCHIVE_SCHEMA)


def running_passengers_stream(rides: DataFrame, folder: str, trigger: dict | None = None):
    """Running passenger totals per cell within each micro-batch, and what the micro-batch adds to each cell.

    The prefix sums run per ingest minute, so a busy cell is never one sort.
    ``total_passengers`` turns them into totals since the beginning.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        kept = R.passenger_rows(batch).persist()
        append_once(R.running_passengers_of(kept, "minute"), f"{folder}/within_batch", STEP, batch_id)
        add_sums(kept.groupBy("cell_id").agg(F.sum("p").alias("added")), folder, batch_id)
        kept.unpersist()
    return start(rides, process, f"{folder}/checkpoint", trigger)


def total_passengers(spark: SparkSession, folder: str, trigger: dict | None = None):
    """Add to each row of ``running_passengers_stream`` what its cell had before; one output row per event."""
    def emit(carried: DataFrame, batch_id: int, steps: list[int]) -> None:
        within = spark.read.schema(f"{RUNNING_SCHEMA}, {STEP} bigint").parquet(f"{folder}/within_batch")
        out = within.where(F.col(STEP).isin(steps)).join(carried, ["cell_id", STEP]).select(
            "cell_id", "ride_id", "is_start", "ingest_time", (F.col("total") + F.col("carried")).alias("total"))
        append_partition(out, f"{folder}/running", BATCH, batch_id)
    return carry_totals(spark, folder, "cell_id", "int", emit, trigger)


def running_keyed_sum(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running passengers per cell over the ride feed read as a stream; returns every emitted row."""
    folder = run_dir(prepare(spark), "running_keyed_sum", folder)
    running_passengers_stream(read_table_stream(spark, data_dir, "ride_events"), folder).awaitTermination()
    total_passengers(spark, folder).awaitTermination()
    return read_appended(spark, f"{folder}/running", RUNNING_SCHEMA)


PLACE_KEY = ["lon", "lat", "window_end_ms", "is_start"]
PLACE_SCHEMA = "lon float, lat float, window_end_ms bigint, is_start boolean, cnt bigint"


def place_counts_update_stream(rides: DataFrame, places_table: str, checkpoint: str,
                               threshold: int = POPULAR_THRESHOLD, windows: Windows = DEFAULT_WINDOWS,
                               trigger: dict | None = None):
    """Window counts in update mode, kept in a places table by key; lateness is ignored.

    Every trigger appends the popular places whose count has changed;
    ``read_latest`` gives the current ones.
    """
    counts = W.count_cell_windows(R.cell_events(rides), windows)

    def process(batch: DataFrame, batch_id: int) -> None:
        append_partition(W.to_places(W.popular(batch, threshold)), places_table, BATCH, batch_id)
    return start(counts, process, checkpoint, trigger, output_mode="update")


def popular_places_table_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Popular places kept current in a table, where each trigger's places replace those of equal key."""
    folder = run_dir(prepare(spark), "popular_places_table_merge", folder)
    rides = read_table_stream(spark, data_dir, "ride_events")
    place_counts_update_stream(rides, f"{folder}/places", f"{folder}/checkpoint").awaitTermination()
    return read_latest(spark, f"{folder}/places", PLACE_KEY, PLACE_SCHEMA)


def watermarked_cell_counts(rides: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Window counts per cell and kind with Spark's event-time watermark (append mode).

    The box test is written so it mentions the event time; Catalyst then keeps
    it above the watermark node, and rides outside the box still advance the
    watermark, as the landed feed intends.
    """
    stamped = R.with_event_time(rides).withWatermark("event_time", windows.delay)
    kept = stamped.filter(F.when(F.col("event_time").isNotNull(), geo.both_in_box()).otherwise(F.lit(False)))
    return W.count_cell_windows(R.with_cell(kept), windows)


def popular_places_stream(rides: DataFrame, places_table: str, index: IndexTarget, checkpoint: str,
                          threshold: int = POPULAR_THRESHOLD, windows: Windows = DEFAULT_WINDOWS,
                          trigger: dict | None = None):
    """Emit each window once when the watermark passes its end; index the popular places.

    Places go to a table (one partition per micro-batch) and, as documents
    with deterministic ids, to the search index in bulks.
    """
    counts = watermarked_cell_counts(rides, windows)

    def process(batch: DataFrame, batch_id: int) -> None:
        places = W.to_places(W.popular(batch, threshold)).persist()
        append_partition(places, places_table, BATCH, batch_id)
        send_documents(with_doc_ids(place_documents(places)), index)
        places.unpersist()
    return start(counts, process, checkpoint, trigger, output_mode="append")
