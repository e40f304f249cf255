"""Standard reports, dashboard datasets and product history views."""
