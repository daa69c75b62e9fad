"""Readers of the raw fetch logs and the live fetchers that produce them."""
