"""Jobs: one module per data domain, composed from the operators."""
