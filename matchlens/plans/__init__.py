"""Report and job plans built from the operators."""
