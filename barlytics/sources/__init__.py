"""Readers and writers for the CSV bar store, published reports, merged tables and stored networks."""
