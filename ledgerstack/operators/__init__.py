"""Table-level operators: landing, cleansing, star schema, quality and analytics."""
