"""Prepare a text corpus for training language models: archives, filters, duplicates, packing."""
