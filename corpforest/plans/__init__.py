"""Reusable distributed plan building blocks (ordering, string assembly)."""
