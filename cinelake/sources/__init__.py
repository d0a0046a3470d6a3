"""Sources and sinks: the JSON lake, per-document files, CSV exports, the warehouse."""
