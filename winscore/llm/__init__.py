"""Operators that prepare large document and web-page collections for training language models."""
