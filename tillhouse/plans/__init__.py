"""Load plans: jobs that create and refresh tables, each in a single atomic transaction."""
