"""Operators for preparing text corpora: scans, classifiers, deduplication, search and packing."""
