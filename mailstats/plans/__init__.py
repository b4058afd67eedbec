"""Whole jobs that read the corpus tables from a folder and return a DataFrame."""
