"""Build a country-year CO2 panel from a wide extract, along with its dashboard and models."""
