"""Sources and sinks: declared schemas, the table loader, files, API responses, catalog and JDBC."""
