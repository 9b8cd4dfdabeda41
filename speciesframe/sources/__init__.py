"""Readers and writers: catalog documents, layers, legacy run folders, annotation lines, JSON lines and tables."""
