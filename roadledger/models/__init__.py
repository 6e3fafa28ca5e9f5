"""Models trained on the archive: durations, causes, risks, regions and forecasts."""
