"""Reusable DataFrame transformations the jobs are built from."""
