"""DataFrame-to-DataFrame steps of the next-word model and its inspections."""
