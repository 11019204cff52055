"""DataFrame-to-DataFrame transformations that do not depend on a store."""
