"""DataFrame operators: observations, merges, id assignment, batching, graphs."""
