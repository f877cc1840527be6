"""DataFrame transformations that read no tables and write only scratch data."""
