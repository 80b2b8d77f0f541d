"""Vocabularies, tokenisation and term matching for text columns."""
