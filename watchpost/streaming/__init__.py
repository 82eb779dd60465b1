"""Structured Streaming jobs that update scores, profiles and alerts from the live feed."""
