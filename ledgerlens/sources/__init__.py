"""Readers for the landed tables and the written stores."""
