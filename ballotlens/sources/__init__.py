"""Readers: the landed tables, raw log and registry files, delivered
archives and portal listing pages."""
