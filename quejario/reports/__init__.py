"""Reports on the published star schema, by line of business and by location."""
