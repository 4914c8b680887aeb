"""DataFrame transformations that neither modify stored tables nor publish output."""
