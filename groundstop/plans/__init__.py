"""DataFrame transformations for flight and weather data."""
