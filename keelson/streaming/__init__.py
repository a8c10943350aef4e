"""Stream sources, per-batch sinks and incremental runs over message logs."""
