"""DataFrame transformations for deliveries, documents and lists."""
