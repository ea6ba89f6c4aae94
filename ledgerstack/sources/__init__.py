"""Sources and sinks: source folders, CSV, workbook and JDBC readers, the layer store."""
