"""DataFrame plans that build the dashboard tables from a source. Jobs decide where to write them."""
