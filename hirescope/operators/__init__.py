"""General-purpose DataFrame operators, designed so that a single hot key cannot stall a job."""
