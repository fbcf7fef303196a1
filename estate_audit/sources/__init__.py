"""Readers that enforce each export's schema and determine which exports are usable."""
