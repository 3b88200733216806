"""Test data builders and naive reference implementations of the library's computations."""
