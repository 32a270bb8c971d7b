"""Prepare a text corpus for training language models: extract, label, clean, deduplicate, count and mix it."""
