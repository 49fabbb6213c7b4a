"""DataFrame -> DataFrame operators over log lines, wire events and enriched events."""
