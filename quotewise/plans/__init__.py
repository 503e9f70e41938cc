"""Jobs that compose the operators into the layer loads and the full run."""
