"""Readers for file and database sources, and writers for stages, tables and deliverables."""
