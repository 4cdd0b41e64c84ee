"""Predictions, recommendations and scores learned from listening history."""
