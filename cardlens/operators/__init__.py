"""DataFrame-to-DataFrame operators and the learned feature stages."""
