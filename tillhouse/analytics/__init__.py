"""Warehouse analytics: drill-downs, market basket analysis, entity resolution, sketches and ML models."""
