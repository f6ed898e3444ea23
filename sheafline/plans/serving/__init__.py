"""Jobs that serve requests in bulk: what-if scenarios, batches, portfolios and routes."""
