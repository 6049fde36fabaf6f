"""Column-level building blocks: score bands, calendar arithmetic, curve families."""
