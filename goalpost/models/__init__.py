"""Statistical models on the yearly results: forecasts, risks, peers, types and adjusted trends."""
