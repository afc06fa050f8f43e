"""Readers for input tables, landing directories and tabular files inside ZIP archives."""
