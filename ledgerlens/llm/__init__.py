"""Preparation of text, page, vector and chat corpora for language-model training."""
