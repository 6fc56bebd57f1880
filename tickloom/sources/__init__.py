"""Data sources and sinks: tables, CSV directory trees, message topics and output stores."""
