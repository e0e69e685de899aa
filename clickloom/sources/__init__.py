"""Data sources and sinks: input tables, topics, databases, versioned tables and scratch storage."""
