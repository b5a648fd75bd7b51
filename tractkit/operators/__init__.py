"""DataFrame -> DataFrame operators: cleaning, indicators, quality checks, geometry and spatial statistics."""
