"""Sample datasets stored as whole CSV files with varying schemas, and models fitted to them."""
