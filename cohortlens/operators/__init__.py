"""DataFrame -> DataFrame operators of the growth and engagement model."""
