"""Sources and sinks: stored tables, JSON-lines exports, raw export lines, writers."""
