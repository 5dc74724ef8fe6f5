"""Composed jobs: each builds one lazy plan from the landed tables."""
