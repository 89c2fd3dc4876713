"""Generic DataFrame transformations that are independent of the shop domain."""
