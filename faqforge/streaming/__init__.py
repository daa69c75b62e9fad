"""Incremental maintenance of dataset A from streams of fetch rows."""
