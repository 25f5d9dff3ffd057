"""Preparation of text corpora and embeddings for language-model training.

Every operator is a Spark job over whole tables: licence recognition, quality
rules, toxicity tagging, near-duplicate detection for texts and vectors, URL
filters, tokenisation, packing, binary token files and sharding. Nothing else
in the library depends on this subpackage.
"""
