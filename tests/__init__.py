"""Tests for the library. All rows and names that the tests build are synthetic."""
