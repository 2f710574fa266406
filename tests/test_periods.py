"""Fetching a period against a made-up portal that notes each request in a file."""

import json
import os
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadgrid.sources.periods import FIELDS, readings_of_period

FIRST = datetime(2022, 3, 1, tzinfo=timezone.utc)
URL = "portal:{start}|{end}|{page}|{page_size}"


def portal(folder, fail_first=False, broken=False):
    """Three rows for each of 60 hours, one of them with half an hour and missing and empty values."""
    first = FIRST

    def get(url):
        start, end, page, size = url.removeprefix("portal:").split("|")
        note = os.path.join(folder, re.sub(r"\W", "_", url))
        again = os.path.exists(note)
        with open(note, "a") as fh:
            fh.write(url + "\n")
        if broken or fail_first and not again:
            raise OSError("made-up failure")
        hours = [first + timedelta(hours=h // 3, minutes=30 * (h % 3 == 2)) for h in reversed(range(180))]
        rows = [{"iu_ac": str(i), "t_1h": h.isoformat(), "k": "" if i % 2 else None, "libelle": 'Rue; "Vé"'} for i, h in enumerate(hours)
                if datetime.fromisoformat(start) <= h <= datetime.fromisoformat(end)]
        return json.dumps(rows[int(page) * int(size):(int(page) + 1) * int(size)]).encode()

    return get


def sent(folder):
    return [open(os.path.join(folder, f)).read().split("\n")[0].removeprefix("portal:").split("|") for f in os.listdir(folder)]


def test_every_row_comes_once_over_requests_that_do_not_overlap(spark, scratch):
    end = FIRST + timedelta(hours=50)
    got = readings_of_period(spark, URL, FIRST + timedelta(hours=2), end, page_size=6, get=portal(scratch, fail_first=True))
    rows = got.collect()
    assert len({r["iu_ac"] for r in rows}) == len(rows) == 48 * 3 + 2
    assert {r["k"] for r in rows} == {"", None} and got.columns[:8] == list(FIELDS)
    requests = sorted({(a, b) for a, b, *_ in sent(scratch)})
    assert len(requests) == 9 and all(b < a for (_, b), (a, _) in zip(requests, requests[1:]))
    assert got.select("req_start").distinct().count() == got.rdd.getNumPartitions() == 9


def test_a_filter_on_the_hour_shortens_the_period(spark, scratch):
    everything = readings_of_period(spark, URL, FIRST, FIRST + timedelta(hours=59), get=portal(scratch))
    some = everything.where((F.col("hour") >= F.lit("2022-03-02 03:00:00").cast("timestamp")) & (F.col("hour") < F.lit("2022-03-02 05:00:00").cast("timestamp")))
    assert some.count() == 6
    assert [r[:2] for r in sent(scratch)] == [["2022-03-02T03:00:00+00:00", "2022-03-02T04:59:59.999999+00:00"]]
    assert everything.where("hour > '2023-01-01'").count() == 0 and len(sent(scratch)) == 1


def test_a_request_that_keeps_failing_fails_the_job(spark, scratch):
    with pytest.raises(Exception, match="made-up failure"):
        readings_of_period(spark, URL, FIRST, FIRST, get=portal(scratch, broken=True)).collect()


@pytest.mark.parametrize("hour", [None, "2022-03-01T01:00:00+00:00"])
def test_rows_outside_the_requested_hours_fail_the_job(spark, hour):
    """The answers are made up: one row without an hour, one of another hour."""
    answer = json.dumps([{"iu_ac": "1", "t_1h": FIRST.isoformat()}, {"iu_ac": "2", "t_1h": hour}]).encode()
    with pytest.raises(Exception, match="rows of other hours"):
        readings_of_period(spark, URL, FIRST, FIRST, get=lambda url: answer).collect()
