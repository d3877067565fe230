"""Read-only reports on weather, energy use and data quality."""
