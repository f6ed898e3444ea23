"""Exploratory data analysis jobs: profiles, distributions and correlations."""
