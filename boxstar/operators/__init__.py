"""DataFrame-to-DataFrame operators of the film-revenue warehouse."""
