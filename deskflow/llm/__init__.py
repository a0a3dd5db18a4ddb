"""Preparation of training data for language models: operators over tables of texts, vectors
and conversations. Nothing else in the library imports this subpackage."""
