"""Preparation of text corpora for training: filters, scans, deduplication, mixing and encoding."""
