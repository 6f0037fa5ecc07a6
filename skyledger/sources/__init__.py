"""Readers and writers: CSV by header name, catalog/Parquet/JDBC tables, table sinks, JSON
endpoints fetched on executors, and the flight landing-feed parsers."""
