"""Models for political positions, factions, topics and predictions."""
