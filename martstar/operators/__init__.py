"""Relational operators and quality rules shared by the plans."""
