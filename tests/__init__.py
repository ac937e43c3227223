"""Library tests. All names, texts and numbers in the test data are synthetic."""
