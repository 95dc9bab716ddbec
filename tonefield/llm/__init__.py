"""Operators for preparing language-model training data, and the jobs that apply them to tables."""
