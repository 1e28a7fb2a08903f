"""DataFrame -> DataFrame operators of the classification job."""
