"""Streams and incremental loads that keep the daily facts current."""
