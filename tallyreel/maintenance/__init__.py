"""Restartable jobs that write tables and keep them up to date."""
