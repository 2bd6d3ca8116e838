"""DataFrame transformations that build the star schema: dimensions, facts and aggregates."""
