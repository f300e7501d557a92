"""Readers for quote feeds, snapshot text files, dimension tables and product events."""
