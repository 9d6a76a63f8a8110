"""Data sources and sinks: directories, CSV files, databases and the search service."""
