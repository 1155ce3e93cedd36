"""Readers and writers: JSON dumps, the table store and the export formats."""
