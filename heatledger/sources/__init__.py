"""Data sources and sinks: file systems, the store, databases and the weather API."""
