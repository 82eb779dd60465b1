"""Behavioural models: the isolation forest and the analyses built on it."""
