"""Readers and writers for raw object directories, archives, tables and the session catalog."""
