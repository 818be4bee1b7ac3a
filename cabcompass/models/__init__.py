"""Statistical models fitted to trip data with Spark."""
