"""Operators that prepare text, page, chat and vector tables as language-model training data."""
