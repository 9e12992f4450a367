"""Readers: posts (tables and streams), raw feed messages, archive files, profiles."""
