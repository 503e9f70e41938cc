"""Sources and sinks: landed poll responses, and the three quote layers as Parquet tables."""
