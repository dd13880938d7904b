"""Driving behaviour reports: trips, manoeuvres and scorecards."""
