"""Operators that turn a crawl into training data: filtering, deduplication, mixing, tokens, archives."""
