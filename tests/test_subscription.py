"""Consumer groups with stored offsets, and watermarks per topic partition."""

import datetime as dt

import pytest

from ridestream.plans import topic as PT
from ridestream.sources import subscription
from ridestream.sources.subscription import ConsumerGroup, deliver
from tests.oracle import assert_same_rows

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("pause", [T0 + dt.timedelta(hours=12), T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=9)], ids=["noon", "before", "after"])
def test_two_runs_deliver_each_message_once(spark, medium, tmp_path, pause):
    folder = str(tmp_path)
    reports = PT.ride_topic_subscription(spark, medium, pause, folder).toPandas()
    assert (reports.messages == reports.rides + reports.undecodable).all()
    group = ConsumerGroup(PT.CONSUMER_GROUP, folder)
    assert_same_rows(group.rides(spark), PT.RIDE_TOPIC_INGEST_SQL, medium)
    assert_same_rows(group.undecodable(spark), PT.RIDE_TOPIC_REJECTS_SQL, medium)
    assert reports.messages.sum() == spark.read.parquet(f"{medium}/ride_messages.parquet").count()
    assert deliver(spark, PT.landed_topic(medium), group) is None
    assert len(PT.ride_topic_subscription(spark, medium, pause, folder).toPandas()) == len(reports)


def test_interrupted_delivery_is_repeated(spark, small, tmp_path, monkeypatch):
    group, topic = ConsumerGroup("g", str(tmp_path)), PT.landed_topic(small)
    monkeypatch.setattr(subscription, "append_once", lambda *_: 1 / 0)  # stops before the offsets are stored
    with pytest.raises(ZeroDivisionError):
        deliver(spark, topic, group)
    assert group.rides(spark).isEmpty() and group.reports(spark).isEmpty()
    monkeypatch.undo()
    deliver(spark, topic, group)
    assert_same_rows(group.rides(spark), PT.RIDE_TOPIC_INGEST_SQL, small)
