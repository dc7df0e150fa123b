"""Experiment workflows: parse text input, split the data, fit models and record results."""

__all__ = []
