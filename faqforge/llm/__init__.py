"""Operators that prepare text corpora for language-model training, and queries that apply them."""
