"""Operators for preparing large text corpora: dedup, scans, scoring, mixing and packing."""
