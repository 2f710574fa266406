import pytest

from roadgrid.functions.measure import cast_measure, drop_blank_measure
from roadgrid.operators.zones import publish_zones
from roadgrid.sources.sinks import write_table
from roadgrid.sources.tables import ZONES_COLUMNS, scan_csv
from tests.fixtures import zones_df


def test_zone_table_round_trips_through_csv(spark, scratch):
    rows = [(0, "1", "  Les Beltourfon ", "1", None, '{"type": "Polygon", "coordinates": [[[0,0],[1,0],[1,1],[0,0]]]}'),
            (1, "2", 'Quai "Vé"; nord', "2", "", "oops")]
    zones = zones_df(spark, rows)
    write_table(publish_zones(zones), f"{scratch}/zones", fmt="csv")
    back = scan_csv(spark, f"{scratch}/zones", columns=ZONES_COLUMNS + ("geom_custom",))
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][1:] == ("1", "  Les Beltourfon ", "1", None, rows[0][5], "[[[0, 0], [1, 0], [1, 1], [0, 0]]]")
    assert got[1][1:] == ("2", 'Quai "Vé"; nord', "2", "", "oops", None)


def test_strict_cast_fails_on_junk(spark):
    ok = spark.createDataFrame([(" 12.5 ",), ("",), (None,)], "k string")
    assert [r[0] for r in cast_measure(ok, strict=True).collect()] == [12.5, None, None]
    bad = spark.createDataFrame([("abc",)], "k string")
    with pytest.raises(Exception, match="not a plain decimal"):
        cast_measure(bad, strict=True).collect()
    assert [r[0] for r in cast_measure(bad).collect()] == [None]


def test_drop_blank_measure(spark):
    df = spark.createDataFrame([("1",), ("",), (None,), (" ",)], "k string")
    assert [r[0] for r in drop_blank_measure(df).collect()] == ["1", " "]


def test_export_keeps_spaces_quotes_and_empty_strings(spark, scratch):
    from roadgrid.sources.sinks import export_csv

    df = spark.createDataFrame([("  Les Beltourfon ", "", None, '{"type": "Polygon"}')], "a string, b string, c string, g string")
    export_csv(df, f"{scratch}/out", single_file=True)
    back = scan_csv(spark, f"{scratch}/out", sep=",").first()
    assert tuple(back) == ("  Les Beltourfon ", "", None, '{"type": "Polygon"}')
