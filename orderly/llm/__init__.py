"""Preparing text for language-model training: deduplication, filtering, extraction, mixing and packing."""
