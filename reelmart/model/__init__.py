"""Film data model for jobs and reports: the source catalogue, the published star schema and the warehouse."""
