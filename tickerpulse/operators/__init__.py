"""DataFrame -> DataFrame operators of the mention and quote jobs."""
