"""Popular places as search documents, sent to a search index in bulk requests.

Documents hold four strings: ``time`` (window end in epoch ms), ``location``
(latitude, a comma, longitude), ``isStart`` and ``cnt``. The document id is a
hash of time, location and isStart, so sending a batch again overwrites the
same documents instead of adding new ones.

``search_index`` is a Spark data source: ``docs.write.format("search_index")``
cuts each partition into bulk requests of at most ``BULK_ACTIONS`` index actions
and sends them from the executors. A request that fails is sent again, up to
``ATTEMPTS`` times in all; then the write fails, and with it the micro-batch, which
runs again. Without a search cluster, the requests go to a folder on any file system
that Spark can write to.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.request
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from ridestream.settings import BULK_ACTIONS, PLACES_DOC_TYPE, PLACES_INDEX

# The bulk sender runs in Python workers on the executors. Its code is shipped
# with each task, so executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BULK_SCHEMA = "actions int, body string"
ATTEMPTS = 3


def place_document_fields() -> list[Column]:
    """A document's fields from a place's columns; floats are written as the shortest text that reads back the same."""
    return [F.col("window_end_ms").cast("string").alias("time"),
            F.concat_ws(",", F.col("lat").cast("string"), F.col("lon").cast("string")).alias("location"),
            F.when(F.col("is_start"), F.lit("true")).otherwise(F.lit("false")).alias("isStart"),
            F.col("cnt").cast("string").alias("cnt")]


def place_documents(places: DataFrame) -> DataFrame:
    """One document per place."""
    return places.select(*place_document_fields())


def with_doc_ids(docs: DataFrame) -> DataFrame:
    """Add ``doc_id`` (from time, location and isStart) and ``source`` (the document as JSON)."""
    identity = F.concat_ws("|", "time", "location", "isStart")
    return docs.select(F.sha2(identity, 256).alias("doc_id"),
                       F.to_json(F.struct("time", "location", "isStart", "cnt")).alias("source"))


@dataclass(frozen=True)
class IndexTarget:
    """Where bulk requests go: an HTTP endpoint, or a folder that receives the request bodies."""

    url: str | None = None
    folder: str | None = None
    index: str = PLACES_INDEX
    doc_type: str | None = None
    bulk_actions: int = BULK_ACTIONS
    timeout_s: float = 30.0

    def with_mapping_type(self) -> "IndexTarget":
        return IndexTarget(self.url, self.folder, self.index, PLACES_DOC_TYPE, self.bulk_actions, self.timeout_s)


def bulk_body(rows: list[tuple[str, str]], target: IndexTarget) -> str:
    """NDJSON body of one bulk request: an index action line, then the document line."""
    lines = []
    for doc_id, source in rows:
        action = {"_index": target.index, "_id": doc_id}
        if target.doc_type:
            action["_type"] = target.doc_type
        lines.append(json.dumps({"index": action}, separators=(",", ":")))
        lines.append(source)
    return "\n".join(lines) + "\n"


def _failure(body: str, target: IndexTarget) -> str | None:
    """Send one bulk request; return an error text, or None on success."""
    try:
        req = urllib.request.Request(target.url.rstrip("/") + "/_bulk", data=body.encode("utf-8"),
                                     headers={"Content-Type": "application/x-ndjson"}, method="POST")
        with urllib.request.urlopen(req, timeout=target.timeout_s) as resp:
            reply = json.loads(resp.read() or b"{}")
        failed = [item["_id"] for entry in reply.get("items", []) for item in entry.values() if item.get("error")]
        return f"documents not indexed: {', '.join(failed)}" if failed or reply.get("errors") else None
    except (OSError, ValueError) as exc:
        return f"{type(exc).__name__}: {exc}"


def _chunks(rows: Iterator[tuple[str, str]], size: int) -> Iterator[list[tuple[str, str]]]:
    pending: list[tuple[str, str]] = []
    for row in rows:
        pending.append(row)
        if len(pending) == size:
            yield pending
            pending = []
    if pending:
        yield pending


@dataclass
class Sent(WriterCommitMessage):
    """What a task has sent."""

    requests: int
    documents: int


class SearchIndexWriter(DataSourceWriter):
    """Sends documents (``doc_id``, ``source``) as bulk requests; a request that keeps failing fails its task."""

    def __init__(self, target: IndexTarget):
        self.target = target

    def write(self, iterator) -> Sent:
        requests = documents = 0
        for rows in _chunks(((r.doc_id, r.source) for r in iterator), self.target.bulk_actions):
            body = bulk_body(rows, self.target)
            for attempt in range(1, ATTEMPTS + 1):
                error = _failure(body, self.target)
                if error is None:
                    break
                if attempt == ATTEMPTS:
                    raise RuntimeError(f"bulk request of {len(rows)} documents failed: {error}")
                time.sleep(attempt)
            requests, documents = requests + 1, documents + len(rows)
        return Sent(requests, documents)

    def commit(self, messages: list[Sent | None]) -> None:
        """All requests have been accepted; the index needs no further step."""

    def abort(self, messages: list[Sent | None]) -> None:
        """What was sent stays: ids don't change, so the next attempt overwrites it."""


class SearchIndexSource(DataSource):
    """``df.write.format("search_index")`` with the fields of ``IndexTarget`` as options."""

    @classmethod
    def name(cls) -> str:
        return "search_index"

    def schema(self) -> str:
        return "doc_id string, source string"

    def writer(self, schema, overwrite: bool) -> SearchIndexWriter:
        options = {k.lower(): v for k, v in self.options.items()}
        return SearchIndexWriter(IndexTarget(url=options["url"], index=options.get("index", PLACES_INDEX), doc_type=options.get("doc_type"),
                                             bulk_actions=int(options.get("bulk_actions", BULK_ACTIONS)),
                                             timeout_s=float(options.get("timeout_s", 30))))


def bulk_requests(docs_with_ids: DataFrame, target: IndexTarget) -> DataFrame:
    """The bulk requests for documents (``doc_id``, ``source``), one row each."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _chunks((row for pdf in batches for row in zip(pdf["doc_id"], pdf["source"])), target.bulk_actions):
            yield pd.DataFrame({"actions": [len(rows)], "body": [bulk_body(rows, target)]}).astype({"actions": "int32"})

    return docs_with_ids.select("doc_id", "source").mapInPandas(run, BULK_SCHEMA)


def send_documents(docs_with_ids: DataFrame, target: IndexTarget) -> None:
    """Send documents (``doc_id``, ``source``) to the index; raises if some could not be delivered."""
    if target.url:
        docs_with_ids.sparkSession.dataSource.register(SearchIndexSource)
        options = {k: v for k, v in asdict(target).items() if v is not None and k != "folder"}
        docs_with_ids.select("doc_id", "source").write.format("search_index").mode("append").options(**options).save()
    elif target.folder:
        bulk_requests(docs_with_ids, target).write.mode("append").parquet(target.folder)
    else:
        raise ValueError("an index target needs a url or a folder")
