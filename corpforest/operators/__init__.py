"""Relational operators over company relations, ownership and the hierarchy index."""
