"""Read input tables, and write outputs so that an interrupted job never corrupts them."""
