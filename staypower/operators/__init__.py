"""DataFrame-to-DataFrame transformations that don't publish any output."""
