"""Predefined queries over a folder of captured tables, each a function of (spark, folder)."""
