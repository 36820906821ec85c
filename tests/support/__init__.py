"""Shared test utilities: synthetic data, brute-force reference jobs and row comparison."""
