"""Regression trees and random forests that train efficiently at depths beyond twenty.

MLlib's forest shuffles full-width statistics for every node of every level, so a hundred deep trees
over one-hot features take minutes even on a small table. Here, as in PLANET (Panda et al. 2009),
only nodes too large for one task are split using shuffled histograms. The rows of all smaller nodes
are shuffled once to tasks that build their subtrees locally.
"""
