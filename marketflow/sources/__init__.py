"""Readers for recorded tables, watchlist files, message streams and web fetches."""
