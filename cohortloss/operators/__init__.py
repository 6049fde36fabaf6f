"""DataFrame operators: triangles, mixes, patterns, curve fits, forecasts."""
