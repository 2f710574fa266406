import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from roadgrid.plans.ingest import MissingColumnsError, parse_checked
from roadgrid.sources import payloads

HEADER = "iu_ac;libelle;t_1h;q;k;etat_trafic;etat_barre;geo_point_2d"
# Made-up response bodies for the tests.
BODY_PLAIN = HEADER + "\n1;Rue A;2026-04-07T02:00:00+02:00;5;1.5;fluide;ouvert;46.6, 3.5\n"
BODY_BOM_CRLF = "﻿" + HEADER + "\r\n2;\"Quai \"\"B\"\"; sud\";2026-04-07T03:00:00+02:00;;;inconnu;ouvert;46.7, 3.4\r\n"
BODY_REORDERED = ("k;iu_ac;geo_point_2d;t_1h;libelle;q;etat_barre;etat_trafic;commentaire\n"
                  "2.5;3;46.6, 3.6;2026-04-08T02:00:00+02:00;Rue C;7;ouvert;dense;note\n"
                  "3.5;4;46.6, 3.6;2026-04-08T02:00:00+02:00;Rue D;7;ouvert;dense\n")
BODY_CUT = HEADER + "\n5;Rue E;2026-04-09T02:00:00+02:00;5;1.5;fluide;ouvert;46.6, 3.5\n6;Rue F;2026-04-09T0"


def _exports(spark, rows):
    data = [(i, d, datetime(2026, 4, 7, i), s, b) for i, d, s, b in rows]
    return spark.createDataFrame(data, "fetch_id bigint, run_date string, requested_at timestamp, "
                                       "http_status int, body string")


def _python_parse(body):
    if body.startswith("﻿"):
        body = body[1:]
    lines = body.split("\n")
    header = lines[0].rstrip("\r").split(";")
    out = []
    for no, line in enumerate(lines[1:], start=2):
        line = line[:-1] if line.endswith("\r") else line
        if not line:
            continue
        fields = next(csv.reader([line], delimiter=";"))
        if len(fields) == len(header):
            d = dict(zip(header, fields))
            out.append((no,) + tuple(d.get(c) or None for c in payloads.READING_FIELDS))
    return out


def test_parsing_matches_python_csv(spark):
    rows = [(1, "2026-04-07", 200, BODY_PLAIN), (2, "2026-04-07", 200, BODY_BOM_CRLF),
            (3, "2026-04-08", 200, BODY_REORDERED), (4, "2026-04-09", 200, BODY_CUT)]
    parsed, quarantine = payloads.parse_payloads(_exports(spark, rows))
    got = {(r["fetch_id"],) + tuple(r)[2:] for r in parsed.collect()}
    expected = {(i,) + t for i, _, _, b in rows for t in _python_parse(b)}
    assert got == expected
    # The reordered body's last line lacks the extra column; the cut-off line is short.
    assert sorted(tuple(r) for r in quarantine.select("fetch_id", "line_no").collect()) == [(3, 3), (4, 3)]


def test_quoted_field_keeps_semicolon_and_quotes(spark):
    parsed, _ = payloads.parse_payloads(_exports(spark, [(2, "2026-04-07", 200, BODY_BOM_CRLF)]))
    row = parsed.first()
    assert row["libelle"] == 'Quai "B"; sud' and row["iu_ac"] == "2" and row["q"] is None


def test_identical_refetch_is_parsed_once_under_latest_fetch(spark):
    rows = [(1, "2026-04-07", 200, BODY_PLAIN), (5, "2026-04-07", 200, BODY_PLAIN),
            (6, "2026-04-07", 503, "<html>down</html>"), (7, "2026-04-07", 200, "")]
    parsed, _ = payloads.parse_payloads(_exports(spark, rows))
    assert [r["fetch_id"] for r in parsed.collect()] == [5]


def test_header_without_required_column_fails(spark, scratch):
    bad = "iu_ac;libelle;t_1h;q\n1;a;b;c\n"
    with pytest.raises(MissingColumnsError):
        parse_checked(_exports(spark, [(1, "2026-04-07", 200, bad)]), f"{scratch}/q")


def test_line_count(spark):
    df = spark.createDataFrame([("a\nb\n",), ("a\nb",), ("a",), ("a\r\nb\r\n",)], "body string")
    assert [r[0] for r in df.select(payloads.line_count("body")).collect()] == [2, 2, 1, 2]


def test_fetch_audit(spark):
    rows = [(1, "2026-04-07", 200, BODY_PLAIN), (2, "2026-04-07", 200, BODY_PLAIN),
            (3, "2026-04-09", 200, BODY_CUT), (4, "2026-04-09", 503, "<html/>"), (5, "2026-04-10", 200, "")]
    got = {r["run_date"]: tuple(r)[1:] for r in payloads.export_fetch_audit(_exports(spark, rows)).collect()}
    assert got == {"2026-04-07": (2, 0, 0, 1, 1, 0), "2026-04-09": (2, 1, 0, 1, 2, 1),
                   "2026-04-10": (1, 0, 1, 0, 0, 0)}
