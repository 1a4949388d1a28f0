"""DataFrame operators that order, clean, encode, split, scale and score tables of any size."""
