"""Column expressions: time parsing and rounding, WKT points, geodesic distance."""
