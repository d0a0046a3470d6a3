"""DataFrame -> DataFrame operators of the catalogue pipeline."""
