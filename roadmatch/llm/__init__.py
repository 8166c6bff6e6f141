"""Preparation of text and vector corpora for training: filters, duplicates, packing, tokens, search."""
