"""Sources and sinks: stored tables, landed snapshot files and flat exports."""
