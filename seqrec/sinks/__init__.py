"""Writers for dictionaries, sequence shards, graphs, queries, predictions and submissions."""
