"""Readers and writers of the tracker's tables."""
