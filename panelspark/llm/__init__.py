"""Operators that prepare text corpora for language-model training: archives,
scans, filters, duplicate removal, scoring, mixing and token files."""
