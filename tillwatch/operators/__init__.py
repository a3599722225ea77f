"""DataFrame transformations that are independent of the input location."""
