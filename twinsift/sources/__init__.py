"""Readers and writers for text corpora, cluster files and declared tables."""
