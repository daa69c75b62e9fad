"""Composed jobs: collection (A), rewrite (B), the full run and its reports."""
