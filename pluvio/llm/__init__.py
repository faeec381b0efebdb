"""Operators for preparing text corpora: repeats, near copies, contamination, languages, personal data, packing."""
