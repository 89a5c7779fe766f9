"""DataFrame -> DataFrame operators of the panel, feature, quality and model jobs."""
