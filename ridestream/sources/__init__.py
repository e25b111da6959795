"""Readers for landed tables, ride files, the ride topic and text."""
