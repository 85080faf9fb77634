"""DataFrame operators: each takes a frame (and rules) and returns a frame."""
