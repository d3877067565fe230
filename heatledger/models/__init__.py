"""Statistical models of energy use and temperature."""
