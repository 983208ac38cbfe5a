"""Preparation of text corpora for language-model training.

Scoring (quality, toxicity, language), cleaning (personal data, secrets,
benchmark passages), near-duplicate search for texts and embeddings, clusters of
embeddings, web archives, source mixing, compressed token shards and the
alignment of two tokenizers. ``corpus_queries`` applies each operator to the
corpus tables of a folder.
"""
