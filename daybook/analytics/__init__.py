"""Product analytics over the event table."""
