"""Jobs that update stored tables from the nightly deliveries."""
