"""Data sources and sinks: input tables, incoming files, persisted results and staging."""
