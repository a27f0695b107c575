"""Table sources and sinks: data folders, scratch storage and the warehouse."""
