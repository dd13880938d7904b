"""Publish sensor events to a topic."""
