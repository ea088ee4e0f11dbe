"""DataFrame -> DataFrame operators over trip and dimension tables."""
