"""Catalogue-independent DataFrame operators: joins, row numbering and graph algorithms."""
