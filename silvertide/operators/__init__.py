"""DataFrame -> DataFrame building blocks of the Silver jobs."""
