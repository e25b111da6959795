"""Physical plans: one shuffle, no Python evaluation, filters and columns pushed to the scan."""

import contextlib
import io
import re

from ridestream.plans import rides as PR
from ridestream.plans import text as PT


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_popular_places_plan(spark, medium):
    plan = physical_plan(PR.popular_places(spark, medium))
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "GreaterThanOrEqual(start_lon" in plan and "LessThanOrEqual(end_lat" in plan
    scanned = re.search(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert scanned is not None
    assert "ingest_time" not in scanned.group(1) and "passenger_cnt" not in scanned.group(1)


def test_distinct_rides_plan(spark, medium):
    plan = physical_plan(PR.popular_places_dedup(spark, medium))
    # formatted plans list operators from the scan up: events reach the first shuffle neither expanded nor held in a hash map
    before_shuffle = plan[plan.index("(1) "):plan.index("Arguments: hashpartitioning(")]
    assert "Expand" not in before_shuffle and "HashAggregate" not in before_shuffle


def test_word_count_plan(spark, medium):
    plan = physical_plan(PT.word_totals(spark, medium))
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "partial_count" in plan
