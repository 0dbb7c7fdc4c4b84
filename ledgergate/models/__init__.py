"""Models trained on accepted events and topic traffic."""
