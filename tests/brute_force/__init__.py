"""Reference implementations that compute each query's expected result in memory with plain Python."""

from tests.brute_force.reports import Reports as BruteForce

__all__ = ["BruteForce"]
