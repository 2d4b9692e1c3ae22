"""Readers and writers for downloads, archives, datasets and tables."""
