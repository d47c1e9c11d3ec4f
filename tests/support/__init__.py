"""Shared test utilities: synthetic data, brute-force reference implementations and assertion helpers."""
