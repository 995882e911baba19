"""Readers and writers: input tables, delivered CSV lines, stored outputs."""
