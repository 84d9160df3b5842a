"""Reports on traffic, sales and data quality, built from the warehouse's operators."""
