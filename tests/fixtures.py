"""Hand-made inputs with known answers.

Zones: a square (1), a concave L (2), a square with a hole (10), a zone
overlapping it (3) and a MultiPolygon (4), in that line order. Readings place
sensors inside, in the L's arm, in the L's bounding box but outside it, in the
hole, in the overlap, on no point, with no space after the comma and in the
MultiPolygon. All values are made up for the tests.
"""

ZONES = [
    (0, "1", "Carré", "1", "48.86, 2.31",
     '{"type": "Polygon", "coordinates": [[[2.30,48.85],[2.32,48.85],[2.32,48.87],[2.30,48.87],[2.30,48.85]]]}'),
    (1, "2", "Équerre", "1", "48.86, 2.33",
     '{"type": "Polygon", "coordinates": [[[2.32,48.85],[2.36,48.85],[2.36,48.87],[2.34,48.87],[2.34,48.89],'
     '[2.32,48.89],[2.32,48.85]]]}'),
    (2, "10", "Anneau", "2", "48.87, 2.40",
     '{"type": "Polygon", "coordinates": [[[2.38,48.85],[2.42,48.85],[2.42,48.89],[2.38,48.89],[2.38,48.85]],'
     '[[2.39,48.86],[2.39,48.88],[2.41,48.88],[2.41,48.86],[2.39,48.86]]]}'),
    (3, "3", "Recouvrement", "2", "48.86, 2.43",
     '{"type": "Polygon", "coordinates": [[[2.41,48.85],[2.44,48.85],[2.44,48.87],[2.41,48.87],[2.41,48.85]]]}'),
    (4, "4", "Archipel", "3", "48.86, 2.47",
     '{"type": "MultiPolygon", "coordinates": [[[[2.46,48.85],[2.48,48.85],[2.48,48.87],[2.46,48.87],'
     '[2.46,48.85]]]]}'),
]
ZONES_SCHEMA = "zone_ord bigint, c_qu string, l_qu string, c_ar string, geom_x_y string, geom string"

_H8, _H9 = "2021-12-14T08:00:00+00:00", "2021-12-14T09:00:00+00:00"
# (iu_ac, t_1h, k, geo_point_2d)
READINGS = [
    ("101", _H8, "10", "48.86, 2.31"), ("102", _H8, "20", "48.855, 2.305"), ("103", _H8, "14.99", "48.88, 2.33"),
    ("104", _H8, "99", "48.88, 2.35"), ("105", _H8, "20", "48.875, 2.40"), ("106", _H8, "40", "48.855, 2.415"),
    ("107", _H8, "50", "48.86, 2.43"), ("108", _H8, "5", None), ("109", _H8, "5", "48.86,2.31"),
    ("110", _H8, "5", "48.86, 2.47"),
    ("101", _H9, "", "48.86, 2.31"), ("102", _H9, "0", "48.855, 2.305"), ("103", _H9, "-1", "48.88, 2.33"),
    ("105", _H9, "nan", "48.875, 2.40"), ("106", _H9, "49.5", "48.855, 2.415"), ("107", _H9, None, "48.86, 2.43"),
]

EXPECTED_LOOKUP = {
    "101": "1", "102": "1", "103": "2", "104": None, "105": "10", "106": "10", "107": "3",
    "108": None, "109": None, "110": None,
}

# (t_1h, c_qu, c_ar, k, risk)
EXPECTED_REPORT = [
    (_H8, "1", "1", 15.0, 1), (_H8, "10", "2", 30.0, 2), (_H8, "2", "1", 14.99, 0), (_H8, "3", "2", 50.0, 3),
    (_H9, "1", "1", 0.0, 0), (_H9, "10", "2", 49.5, 2), (_H9, "2", "1", -1.0, 3),
]


def readings_df(spark, rows=READINGS, run_date="2021-12-15", fetched_at="2021-12-15 00:10:00"):
    from datetime import datetime

    ts = datetime.fromisoformat(fetched_at)
    data = [(iu, "label " + iu, t, None, k, "fluide", "ouvert", p, run_date, ts) for iu, t, k, p in rows]
    schema = ("iu_ac string, libelle string, t_1h string, q string, k string, etat_trafic string, "
              "etat_barre string, geo_point_2d string, run_date string, fetched_at timestamp")
    return spark.createDataFrame(data, schema)


def zones_df(spark, rows=ZONES):
    return spark.createDataFrame(rows, ZONES_SCHEMA)
