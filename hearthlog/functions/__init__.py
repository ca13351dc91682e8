"""Scalar expressions over JSON, text and time."""
