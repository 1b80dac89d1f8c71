"""Sources and sinks: typed table reads, lake zones, mart publishing."""
