"""Preparing large text corpora for model training: scoring, tokenizing, deduplicating, packing, searching."""
