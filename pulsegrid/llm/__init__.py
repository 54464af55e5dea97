"""Operators that prepare text corpora for training: scans, filters, de-duplication, mixing and archives."""
