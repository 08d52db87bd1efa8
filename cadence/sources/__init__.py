"""Readers and writers for the play-event log and its lookup tables."""
