"""The scheduled network: stops, links, service levels and reachability."""
