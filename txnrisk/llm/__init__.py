"""Operators that prepare text, chat and vector data for language-model training.

Nothing else in the library imports this subpackage.
"""
