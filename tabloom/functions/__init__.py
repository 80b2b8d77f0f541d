"""Column expressions: scalar transforms, keyed random numbers, text cleaning and aggregate metrics."""
