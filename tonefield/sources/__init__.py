"""Readers for the raw inputs: tables, text files, corpora, web pages and post logs."""
