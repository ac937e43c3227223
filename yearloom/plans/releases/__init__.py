"""Incremental releases of indicator values that update, insert or withdraw values in the panel."""
