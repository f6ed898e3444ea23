"""Jobs that feed the dashboard: KPIs, filters and the record browser."""
