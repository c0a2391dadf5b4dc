"""Sources and sinks: declared-schema readers, upload and request ingestion, CSV export."""
