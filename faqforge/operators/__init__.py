"""Table-level operators of the collect and rewrite phases."""
