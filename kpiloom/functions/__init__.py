"""Reusable column expressions: text cleaning and calendar arithmetic."""
