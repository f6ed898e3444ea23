"""Training sequence packing: ``pieces`` tokenizes and splits documents, ``best_fit`` packs them."""
