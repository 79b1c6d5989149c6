"""Sources and sinks: lake tables, landing files, CSV, JDBC and the weather service."""
