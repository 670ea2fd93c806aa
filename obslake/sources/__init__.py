"""Readers for the lake's tables, landing log and landing files."""
