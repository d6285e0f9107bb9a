"""Preparing training data for language models from large document tables."""
