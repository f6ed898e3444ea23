"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

``weights`` converts texts to weighted shingle sets, ``sampling`` computes their signatures, ``links``
verifies candidates that share an LSH band, and ``classes`` groups linked documents into clusters.
"""
