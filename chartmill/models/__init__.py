"""Typed patient, encounter and observation models that define the column names for all analyses."""
