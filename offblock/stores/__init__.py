"""Incrementally maintained tables. Every update is safe to interrupt or retry."""
