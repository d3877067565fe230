"""DataFrame transformations for the weather collection pipeline."""
