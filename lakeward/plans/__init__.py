"""Whole jobs: lake initialisation, batch and API ingestion, atomic registration."""
