"""Sources and sinks: named tables, envelope JSON files, flat CSV files, the stored table."""
