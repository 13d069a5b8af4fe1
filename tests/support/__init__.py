"""Shared test utilities: input tables, brute-force reference models and assertion helpers."""
