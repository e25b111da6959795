"""Streams that stop and start again in the same folder read each row once."""

import pytest

from ridestream.plans.rides import popular_places
from ridestream.plans.topic import ride_topic_ingest
from ridestream.sinks.search_index import IndexTarget, send_documents
from ridestream.streaming import  rides, words


def test_failed_delivery_fails_the_write(spark, monkeypatch):
    """Nothing listens at the address."""
    docs = spark.createDataFrame([("1", "{}")], "doc_id string, source string")
    with pytest.raises(Exception, match="bulk request of 1 documents failed"):
        send_documents(docs, IndexTarget(url="http://127.0.0.1:9"))
