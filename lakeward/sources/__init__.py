"""Readers: catalog tables, delimited records, stored objects and HTTP JSON."""
