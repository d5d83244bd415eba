"""Device-reported providers and locations, and the traffic attributed to them."""
