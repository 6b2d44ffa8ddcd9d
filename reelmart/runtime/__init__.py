"""Helpers for running jobs: sessions, shared scratch space, files and concurrent actions."""
