"""Preparing text corpora for language-model training, at cluster scale."""
