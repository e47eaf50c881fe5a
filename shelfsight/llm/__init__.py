"""Operators that prepare text for training language models: duplicates,
benchmark leaks, URL lists, tokens, quality, shards, chats and fingerprints."""
