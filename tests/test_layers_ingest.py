import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from roadgrid.operators.layers import choropleth_layer, hourly_map_frames, label_layer
from roadgrid.operators.report import zone_hourly_congestion
from roadgrid.operators.spatial import build_zone_lookup
from roadgrid.plans.ingest import NoGoodFetchError, daily_ingest_run
from roadgrid.sources import portal
from tests.fixtures import readings_df, zones_df


def _report(spark):
    readings, zones = readings_df(spark), zones_df(spark)
    return zone_hourly_congestion(readings, build_zone_lookup(readings, zones), zones), zones


def test_choropleth_titles_and_colours(spark):
    report, _ = _report(spark)
    rows = {(r["t_1h"][11:13], r["c_qu"]): (r["title"], r["colour"]) for r in choropleth_layer(report).collect()}
    assert rows[("08", "1")] == ("Paris : 2021-12-14 08:00:00", "yellow")
    assert rows[("08", "3")][1] == "red" and rows[("09", "2")][1] == "red" and rows[("08", "2")][1] == "green"


def test_frames_are_feature_collections_in_zone_text_order(spark):
    report, _ = _report(spark)
    frames = {r["t_1h"][11:13]: r for r in hourly_map_frames(choropleth_layer(report)).collect()}
    frame = json.loads(frames["08"]["frame"])
    assert frame["type"] == "FeatureCollection" and frame["title"] == "Paris : 2021-12-14 08:00:00"
    assert frame["center"] == [48.856578, 2.351828] and frame["zoom"] == 12
    assert [f["properties"]["c_qu"] for f in frame["features"]] == ["1", "10", "2", "3"]
    assert frames["08"]["n_features"] == 4
    first = frame["features"][0]
    assert first["type"] == "Feature" and first["geometry"]["type"] == "Polygon"
    assert first["properties"] == {"c_qu": "1", "risk": 1, "colour": "yellow"}


def test_frame_geometry_is_null_for_invalid_json(spark):
    layer = spark.createDataFrame([("h", "1", "1", "Paris : h", "oops", 0, "green")],
                                  "t_1h string, c_qu string, c_ar string, title string, geom string, risk int, "
                                  "colour string")
    frame = json.loads(hourly_map_frames(layer).first()["frame"])
    assert frame["features"][0]["geometry"] is None


def test_labels_skip_unparseable_positions(spark):
    report, zones = _report(spark)
    zones = zones.where("c_qu <> '1'").unionByName(
        spark.createDataFrame([(0, "1", "Carré", "1", None, "{}")], zones.schema))
    labels = {r["c_qu"]: (r["lat"], r["lon"], r["label"]) for r in label_layer(report, zones).collect()}
    assert "1" not in labels and labels["2"] == (48.86, 2.33, "2")


BODY = ("iu_ac;libelle;t_1h;q;k;etat_trafic;etat_barre;geo_point_2d\n"
        "101;Rue A;2021-12-14T08:00:00+00:00;5;12.5;fluide;ouvert;48.86, 2.31\n"
        "999;Rue Z;2021-12-14T08:00:00+00:00;5;3;fluide;ouvert;48.88, 2.33\n")


def _exports(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, run_date string, requested_at timestamp, "
                                       "http_status int, body string")


def test_daily_ingest_run_lands_parses_and_enriches(spark, scratch, monkeypatch):
    from roadgrid.plans import ingest

    exports = _exports(spark, [(1, "2021-12-15", datetime(2021, 12, 15, 0, 5), 200, BODY)])
    tables = {"readings": readings_df(spark), "zones": zones_df(spark), "exports": exports}
    monkeypatch.setattr(ingest.TrafficData, "table", lambda self, name: tables[name])
    out = daily_ingest_run(spark, "unused", "2021-12-15", out_dir=f"{scratch}/daily")
    rows = {r["iu_ac"]: (r["c_qu"], r["fetched_at"].isoformat(), r["day"]) for r in out.collect()}
    # Sensor 999 is new today and is placed with the day's own positions.
    assert rows == {"101": ("1", "2021-12-15T00:05:00", "15"), "999": ("2", "2021-12-15T00:05:00", "15")}
    assert os.path.isdir(f"{scratch}/daily/export/export_date=2021-12-15")
    assert os.path.isdir(f"{scratch}/daily/raw/run_date=2021-12-15")


def test_daily_ingest_run_fails_without_a_good_fetch(spark, scratch, monkeypatch):
    from roadgrid.plans import ingest

    exports = _exports(spark, [(1, "2021-12-15", datetime(2021, 12, 15, 0, 5), 503, "<html/>"),
                               (2, "2021-12-15", datetime(2021, 12, 15, 0, 9), 200, "")])
    tables = {"readings": readings_df(spark), "zones": zones_df(spark), "exports": exports}
    monkeypatch.setattr(ingest.TrafficData, "table", lambda self, name: tables[name])
    with pytest.raises(NoGoodFetchError):
        daily_ingest_run(spark, "unused", "2021-12-15", out_dir=f"{scratch}/daily")
    assert not os.path.exists(f"{scratch}/daily")


def test_portal_source_fetches_one_partition_per_day(spark, scratch):
    for day in ("2021-12-14", "2021-12-15"):
        with open(f"{scratch}/{day}.csv", "w", encoding="utf-8") as fh:
            fh.write(BODY)
    url = f"file://{scratch}/{{run_date}}.csv"
    df = portal.readings_source(spark, url, "2021-12-14", "2021-12-15")
    assert df.rdd.getNumPartitions() == 2
    got = {r["run_date"]: (r["http_status"], r["body"]) for r in df.collect()}
    assert got == {"2021-12-14": (200, BODY), "2021-12-15": (200, BODY)}
    with pytest.raises(Exception, match="2021-12-16.csv"):
        portal.readings_source(spark, url, "2021-12-14", "2021-12-16").collect()
    with pytest.raises(Exception, match="zones.csv"):
        portal.zones_source(spark, f"file://{scratch}/zones.csv").collect()


def test_portal_source_fetches_all_pages_of_a_day(spark, scratch):
    for name, rows in (("14-0", "1\n2\n"), ("14-1", "3"), ("14-2", ""), ("15-0", ""), ("16-0", "4\n")):
        with open(f"{scratch}/2021-12-{name}.csv", "w") as fh:
            fh.write("iu_ac\n" + rows)
    url = f"file://{scratch}/{{run_date}}-{{page}}.csv"
    got = portal.readings_source(spark, url, "2021-12-14", "2021-12-15").collect()
    assert sorted((r["fetch_id"], r["body"]) for r in got) == [
        (20211214000000, "iu_ac\n1\n2\n"), (20211214000001, "iu_ac\n3"), (20211214000002, "iu_ac\n"), (20211215000000, "iu_ac\n")]
    with pytest.raises(Exception):  # page 1 is missing
        portal.readings_source(spark, url, "2021-12-16").collect()


def test_portal_source_splits_a_day_that_reaches_the_row_limit(spark, scratch):
    """A made-up portal that cuts every export off after four rows; 18 rows in the day."""
    rows = [(hour, f"row {i}") for i, hour in enumerate([0, 0, 0, 1, 2, 5, 5, 6, 7, 11, 12, 13, 14, 17, 20, 21, 22, 23])]
    midnight = datetime(2021, 12, 14, tzinfo=timezone.utc)
    for first in range(24):
        for last in range(first + 1, 25):
            start, end = ((midnight + timedelta(hours=h)).isoformat() for h in (first, last))
            lines = [text for hour, text in rows if first <= hour < last][:4]
            with open(f"{scratch}/{start}_{end}.csv", "w", encoding="utf-8") as fh:
                fh.write("\n".join(["header", *lines]) + "\n")
    url = f"file://{scratch}/{{start}}_{{end}}.csv"
    got = portal.readings_source(spark, url, "2021-12-15", row_limit=4).collect()
    assert [line for r in got for line in r["body"].splitlines()[1:]] == [text for _, text in rows]
    assert len({r["fetch_id"] for r in got}) == len(got) and {r["run_date"] for r in got} == {"2021-12-15"}
    with pytest.raises(Exception, match="limit of 3 rows"):
        portal.readings_source(spark, url, "2021-12-15", row_limit=3).collect()


def test_zone_export_keeps_line_order(spark, scratch):
    text = ("c_qu;l_qu;c_ar;geom_x_y;geom\n"
            '7;"Quai ""A""";1;48.1, 2.1;"{""type"": ""Polygon"", ""coordinates"": [[[0,0],[1,0],[1,1],[0,0]]]}"\n'
            "3;Rue B;2;;{}\n")
    with open(f"{scratch}/zones.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    zones = portal.parse_zone_export(portal.zones_source(spark, f"file://{scratch}/zones.csv")).collect()
    assert [(r["zone_ord"], r["c_qu"], r["l_qu"], r["geom_x_y"]) for r in zones] == [
        (0, "7", 'Quai "A"', "48.1, 2.1"), (1, "3", "Rue B", None)]
    assert json.loads(zones[0]["geom"])["type"] == "Polygon"
