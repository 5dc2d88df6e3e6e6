"""Sources and sinks: CSV and workbook readers, conversion, catalog, staging, JDBC."""
