"""Read inputs against declared schemas and publish results as views and stored tables."""
