"""DataFrame -> DataFrame building blocks of the weather jobs."""
