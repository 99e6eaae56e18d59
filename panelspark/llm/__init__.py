"""Operators for preparing language-model training text: counting, scoring, filtering, de-duplicating and mixing documents."""
