"""DataFrame transformations that define the shop's tables. This package performs no writes."""
