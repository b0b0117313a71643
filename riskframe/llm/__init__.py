"""Preparation of text corpora for language-model training: de-duplication, scoring, mixing, packing, search."""
