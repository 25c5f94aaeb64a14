"""DataFrame transformations parameterized by column name and independent of storage layout."""
