"""Structured Streaming jobs over the change feed, the tickets table and the landing feed, with
exactly-once sinks written per micro-batch id."""
