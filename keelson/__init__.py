"""PySpark jobs for tables and streams: checked pipelines, change capture, keyed
and versioned cell tables, message-log ingestion, recommendation and features.

Subpackages: ``sources`` (readers, writers, stores), ``functions`` (column
functions), ``operators`` (DataFrame operators), ``streaming`` (stream sources
and replay-safe sinks) and ``plans`` (the jobs, one module per domain).
"""
