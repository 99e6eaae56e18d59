"""DataFrame -> DataFrame building blocks of the library."""
