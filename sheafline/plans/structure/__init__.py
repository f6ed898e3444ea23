"""Unsupervised learning jobs: PCA, flat and hierarchical clustering, and similarity search."""
