"""DataFrame transformations. They do not publish output or depend on table locations."""
