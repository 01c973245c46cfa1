"""DataFrame transformations. Those that require fitting store their fitted state in a small class."""
