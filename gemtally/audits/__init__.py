"""Read-only data quality checks for messages, deliveries and game rules."""
