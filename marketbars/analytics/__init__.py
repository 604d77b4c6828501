"""Read-only analytical queries over the star schema and the feed."""
