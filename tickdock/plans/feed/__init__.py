"""Subscription, continuity and delivery checks for feed connections."""
