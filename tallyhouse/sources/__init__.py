"""Readers and writers for the landing area, export archive, stored tables and SQL databases."""
