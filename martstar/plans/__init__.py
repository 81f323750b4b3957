"""Table-level plans: cleaning, the star schema, quality suites, analytics,
reports and the end-to-end jobs."""
