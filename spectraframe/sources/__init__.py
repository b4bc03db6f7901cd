"""Sources and sinks: run-file readers, exports, batch ingestion and merging."""
