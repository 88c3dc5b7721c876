"""Plans: typing profiles, warehouse builders and loads, reports."""
