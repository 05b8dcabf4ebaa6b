"""Read-only analyses of readings, forecasts and run logs."""
