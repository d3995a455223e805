"""Corpus preparation for language-model training: filters, duplicate search, tokenizing and archives.

Nothing outside this package imports it.
"""
