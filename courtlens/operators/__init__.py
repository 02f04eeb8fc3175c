"""Analytic questions over the stored tables, as DataFrame functions."""
