"""Jobs over the rental sources: star schema, checks, reports and the refresh pipeline."""
