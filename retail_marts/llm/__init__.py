"""Preparing text for training language models, as Spark jobs over document and page tables."""
