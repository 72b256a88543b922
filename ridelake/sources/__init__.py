"""Readers for landed tables, files, paged APIs and databases."""
