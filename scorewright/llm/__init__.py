"""Operators for language-model training data: cleaning, matching and packing of documents."""
