"""Sources and sinks: log folders, the monitoring topic, the hot tier and the cold archive."""
