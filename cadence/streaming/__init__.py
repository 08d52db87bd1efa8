"""Incremental and streaming maintenance of the session tables."""
