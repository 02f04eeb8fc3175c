"""Readers for the raw inputs: states sheet, court listing pages, landed API pages."""
