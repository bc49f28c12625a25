"""Catalogue jobs: loads, feature tables, reports, exploration and models."""
