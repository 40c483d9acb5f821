"""Data sources and sinks: the catalog service, its response logs and the lake's tables."""
