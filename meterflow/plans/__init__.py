"""Stored tables and the jobs that build and load them."""
