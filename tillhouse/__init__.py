"""Tillhouse uses Spark to load raw retail invoice lines into a star-schema warehouse and analyse them."""

from tillhouse.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
