"""Readers and stores: raw exports, the warehouse, results and serving tables."""
