"""Readers for landed tables, feed files and the tick topic."""
