"""The win model: an MLlib regression tree on seven team-game features."""
