"""Readers and writers: topic logs, key/value hashes, relational tables, graph tables,
versioned keyed tables and client-delivered sinks."""
