"""Sources and sinks: input tables, directories of small files, and persisted results."""
