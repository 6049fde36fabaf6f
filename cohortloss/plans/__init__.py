"""End-to-end runs that chain ingestion, triangles, fits, forecasts and exports."""
