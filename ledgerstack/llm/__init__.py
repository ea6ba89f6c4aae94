"""Corpus preparation for language-model training: filtering, de-duplication, tokens and packing."""
