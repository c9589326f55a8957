"""DataFrame transformations for the monthly pipeline, composed in ``month``."""
