"""Readers of the landing tables and writers/readers of the deliverables."""
