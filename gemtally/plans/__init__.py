"""Silver and gold table definitions, and the logic that builds and refreshes them."""
