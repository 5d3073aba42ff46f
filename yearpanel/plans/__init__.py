"""Composed jobs: read the panel's tables, run operators, stage and publish."""
