"""DataFrame-to-DataFrame operators: validation, time bins, keys, similarity, reports."""
