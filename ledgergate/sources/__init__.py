"""Sources and sinks: tables, topics, output folders and scratch space."""
