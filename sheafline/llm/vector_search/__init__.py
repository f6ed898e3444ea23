"""Exact top-k inner product search, per shard (``kd_tree``) and across shards (``search``)."""
