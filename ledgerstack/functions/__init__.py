"""Column-level helpers: text rules, type conversion and wall-clock time."""
