"""Whole jobs and the catalogue of named queries over profile tables."""
