"""Preparation of text corpora for language-model training, over documents, pages and benchmark tables."""
