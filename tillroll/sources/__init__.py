"""Readers for invoice lines: files, the sales database, and the export feed."""
