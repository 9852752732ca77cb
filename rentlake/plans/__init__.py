"""Batch and refresh plans of the listings lake: silver, gold, reports."""
