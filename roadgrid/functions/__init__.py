"""Column expressions: measure parsing, congestion bands, points, GeoJSON and time."""
