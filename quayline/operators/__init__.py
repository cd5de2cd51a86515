"""Relational operators that stay distributed under heavy key skew."""
