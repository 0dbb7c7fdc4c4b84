"""Read-only reports on feeds, topics, the raw table and accepted events."""
