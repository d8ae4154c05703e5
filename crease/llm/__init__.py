"""Preparing text for language-model training: filtering, de-duplication, tokenizing, packing."""
