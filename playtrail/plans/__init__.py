"""DataFrame-to-DataFrame transformations of game logs. None of them modifies a stored table."""
