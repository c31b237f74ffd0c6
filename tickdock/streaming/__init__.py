"""Shared streaming job lifecycle and bad record policies."""
