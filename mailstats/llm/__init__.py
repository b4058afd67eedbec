"""Preparing text corpora for language-model training: extraction, language
and quality decisions, duplicate and benchmark removal, and tokenisation."""
