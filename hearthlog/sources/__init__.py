"""Readers for captured tables, log archives and landing directories."""
