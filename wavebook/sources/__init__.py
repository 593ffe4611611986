"""Readers and writers for input tables, raw files, SAS transport data, JSON and the stores."""
