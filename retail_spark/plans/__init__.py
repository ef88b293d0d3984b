"""Jobs that build the warehouse tables, marts, checks and analytics from the raw extracts."""
