"""Prepare a web-scale corpus for language model training: filtering, deduplication, tokenization and packing.

Every operator accepts full texts of any length and returns no rows for empty input. Unless an operator states
otherwise, documents that share an id are deduplicated by keeping the one with the lexicographically greatest text.
"""
