"""DataFrame operators of the rating pipeline, one module per concern."""
